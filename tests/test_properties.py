"""Laws every result obeys, the text source, and strict parsing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoplens.plans import ingest, items, orders, payments, urls
from shoplens.sources import lines as L
from shoplens.sources.tables import read_text_feed
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_window_counts_sum_to_views_times_windows(spark, dataset):
    folder = data_dir(dataset)
    views = ingest.page_view_events(spark, folder).count()
    total = items.item_window_counts(spark, folder).agg(F.sum("view_count")).first()[0]
    assert total == 12 * views
    hits = ingest.ingest_access_log(spark, folder).count()
    total = urls.url_window_counts(spark, folder).agg(F.sum("view_count")).first()[0]
    assert total == 120 * hits


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_each_create_has_one_outcome(spark, dataset):
    folder = data_dir(dataset)
    creates = spark.read.parquet(f"{folder}/order_log.parquet").where(
        F.col("event_type") == "create").count()
    out = orders.order_timeout_outcomes(spark, folder)
    assert out.count() == creates == out.select("create_seq").distinct().count()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_each_payment_and_receipt_has_one_status(spark, dataset):
    folder = data_dir(dataset)
    result = payments.payment_reconciliation(spark, folder)
    pays = ingest.payment_events(spark, folder).count()
    receipts = spark.read.parquet(f"{folder}/receipt_log.parquet").count()
    assert result.where(F.col("pay_seq").isNotNull()).select("pay_seq").distinct().count() == pays
    assert result.agg(F.count("pay_seq")).first()[0] == pays
    assert result.agg(F.count("receipt_seq")).first()[0] == receipts
    assert result.select("receipt_seq").where(F.col("receipt_seq").isNotNull()).distinct().count() == receipts


def test_text_feed_keeps_line_order(spark):
    folder = tempfile.mkdtemp()
    # Made-up behaviour lines written as a plain text file.
    with open(os.path.join(folder, "part-0.txt"), "w") as fh:
        fh.write("1,10,100,pv,5\n2,20,200,cart,6\nbad line\n3,30,300,pv,7\n")
    lines = read_text_feed(spark, folder)
    ordered = [r.value for r in lines.orderBy("seq").collect()]
    assert ordered == ["1,10,100,pv,5", "2,20,200,cart,6", "bad line", "3,30,300,pv,7"]
    assert L.behavior_events(lines).count() == 3
    assert [r.reason for r in L.behavior_rejects(lines).collect()] == ["fields"]


def test_strict_parsing_fails_on_a_malformed_line(spark):
    # Made-up lines: one good, one malformed.
    lines = spark.createDataFrame([(1, "1,2,3,pv,4"), (2, "oops")], "seq bigint, value string")
    clean = lines.where("seq = 1")
    assert L.behavior_events(clean, on_error="fail").count() == 1
    with pytest.raises(PySparkException):
        L.behavior_events(lines, on_error="fail").collect()


@pytest.mark.parametrize("pieces", [1, 3, 16])
def test_spread_rank_equals_single_sort(spark, pieces):
    from pyspark.sql import Window
    from shoplens.operators.windows import rank_in_window
    counts = items.item_window_counts(spark, data_dir("odd"))
    got = rank_in_window(counts, "item_id", pieces=pieces)
    order = Window.partitionBy("window_end").orderBy(F.col("view_count").desc(), "item_id")
    exp = counts.withColumn("rank", F.row_number().over(order))
    cols = ["window_end", "rank", "item_id", "view_count"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(
        tuple(r) for r in exp.select(*cols).collect())


@pytest.mark.parametrize("prune_from", [1, 1000])
def test_pruned_top_n_equals_full_ranking(spark, prune_from):
    from shoplens.operators.windows import sliding_top_n, top_n_per_window
    views = ingest.page_view_events(spark, data_dir("odd"))
    got = sliding_top_n(views, "item_id", 3, prune_from=prune_from)
    exp = top_n_per_window(items.item_window_counts_of(views), "item_id", 3)
    cols = ["window_end", "rank", "item_id", "view_count"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(
        tuple(r) for r in exp.select(*cols).collect())


@pytest.mark.parametrize("job", [items.hot_items_report, ingest.ingest_access_log,
                                 orders.order_outcome_daily_counts,
                                 payments.reconciliation_status_counts],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_session_time_zone(spark, job):
    folder = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(tuple(r) for r in job(spark, folder).collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = sorted(tuple(r) for r in job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
