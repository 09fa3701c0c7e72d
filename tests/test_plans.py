"""Physical plans stay on the JVM fast path: no Python per row, no cross products."""

from __future__ import annotations

import pytest

from shoplens.plans import ingest, items, logins, orders, payments, urls
from tests.conftest import data_dir

BATCH_JOBS = [
    ingest.ingest_behavior_lines, ingest.ingest_access_log, ingest.payment_events,
    items.hot_items, items.item_window_ranks, items.hot_items_report, items.late_behavior_rows,
    urls.hot_urls, urls.hot_urls_report, urls.late_access_log_rows,
    logins.login_failure_warnings, orders.order_timeout_outcomes,
    orders.approx_order_pay_delay_quantiles, payments.payment_reconciliation,
    payments.tx_pairs_unique_ids, payments.reconciliation_status_counts,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_rows_or_cross_products(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not [word for word in FORBIDDEN if word in plan]


def test_payment_filter_and_columns_reach_the_scan(spark):
    plan = _plan(ingest.payment_events(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(tx_id), Not(EqualTo(tx_id,))]" in plan


def test_receipt_scan_reads_only_needed_columns(spark):
    plan = _plan(payments.tx_unmatched_receipts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,tx_id:string,pay_channel:string,event_time:bigint>" in plan


def test_order_scan_prunes_columns(spark):
    plan = _plan(orders.order_timeout_outcomes(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,order_id:bigint,event_type:string,event_time:bigint>" in plan


def test_top_n_is_limited_before_the_shuffle(spark):
    plan = _plan(items.hot_items(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
