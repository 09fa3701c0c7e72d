"""Estimated rankings and quantiles stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.plans import items, orders, urls
from tests.conftest import data_dir


def _check_bounds(estimates, exact, key, n, capacity):
    total = exact.groupby("window_end").view_count.sum()
    merged = estimates.merge(exact, on=["window_end", key], how="left", suffixes=("", "_true"))
    assert merged.view_count_true.notna().all(), "listed key never occurred in its window"
    slack = merged.window_end.map(total) / (capacity + 1)
    assert (merged.view_count >= merged.view_count_true).all()
    assert (merged.view_count <= merged.view_count_true + slack).all()
    assert set(estimates.window_end) == set(exact.window_end)
    ranks = estimates.sort_values(["window_end", "rank"]).groupby("window_end")["rank"]
    assert all(list(r) == list(range(1, len(r) + 1)) and len(r) <= n for _, r in ranks)
    lowest = estimates.groupby("window_end").view_count.min()
    listed = set(zip(estimates.window_end, estimates[key]))
    beaten = exact[exact.view_count > exact.window_end.map(lowest)]
    assert all((w, k) in listed for w, k in zip(beaten.window_end, beaten[key]))
    sizes = exact.groupby("window_end").size()
    small = sizes[sizes <= n].index
    assert (estimates[estimates.window_end.isin(small)].groupby("window_end").size()
            == sizes[small]).all()


@pytest.mark.parametrize("capacity", [3, 1000])
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_approx_hot_items_bounds(spark, dataset, capacity):
    folder = data_dir(dataset)
    est = items.approx_hot_items(spark, folder, capacity).toPandas()
    exact = items.item_window_counts(spark, folder).toPandas()
    _check_bounds(est, exact, "item_id", 3, capacity)


@pytest.mark.parametrize("capacity", [5, 1000])
def test_approx_hot_urls_bounds(spark, capacity):
    folder = data_dir("sf0.001")
    est = urls.approx_hot_urls(spark, folder, capacity).toPandas()
    exact = urls.url_window_counts(spark, folder).toPandas()
    _check_bounds(est, exact, "url", 5, capacity)


def test_full_capacity_is_exact(spark):
    folder = data_dir("sf0.001")
    est = items.approx_hot_items(spark, folder).toPandas().sort_values(["window_end", "rank"])
    exact = items.hot_items(spark, folder).toPandas().sort_values(["window_end", "rank"])
    assert est.values.tolist() == exact.values.tolist()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_pay_delay_quantiles_rank_error(spark, dataset):
    folder = data_dir(dataset)
    est = orders.approx_order_pay_delay_quantiles(spark, folder).toPandas()
    paid = orders.orders_paid(spark, folder).toPandas()
    paid["day"] = paid.create_time.floordiv(86400)
    for row in est.itertuples():
        day = (np.datetime64(row.event_day, "D") - np.datetime64("1970-01-01", "D")).astype(int)
        delays = paid[paid.day == day].pay_delay.to_numpy()
        assert row.paid == len(delays)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in set(delays)
            assert (delays < v).mean() <= q + 0.01
            assert (delays <= v).mean() >= q - 0.01
