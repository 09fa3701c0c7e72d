"""Leaderboard text, one report per window, in the shop's console layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.fields import epoch_text

# Labels of the two console reports: "time", "item id", "views", "traffic".
TIME_LABEL = "时间: "
ITEM_ID_LABEL = "商品ID="
ITEM_VIEWS_LABEL = "浏览量="
URL_TRAFFIC_LABEL = "流量="


def _report(ranked: DataFrame, key: str, head_rule: int, tail_rule: int, line) -> DataFrame:
    """Group a window's ranked rows (at most n per window) into one text block."""
    rows = F.array_sort(F.collect_list(F.struct("rank", key, "view_count")))
    grouped = ranked.groupBy("window_end").agg(rows.alias("_rows"))
    body = F.array_join(F.transform(F.col("_rows"), line), "")
    report = F.concat(
        F.lit("=" * head_rule + "\n"),
        F.lit(TIME_LABEL), epoch_text(F.col("window_end")), F.lit("\n"),
        body,
        F.lit("=" * tail_rule + "\n"))
    return grouped.select("window_end", report.alias("report"))


def item_report(ranked: DataFrame) -> DataFrame:
    """Item leaderboard per window from ``window_end, rank, item_id, view_count`` rows."""
    def line(r):
        return F.concat(F.lit("No."), r["rank"].cast("string"), F.lit(": " + ITEM_ID_LABEL),
                        r["item_id"].cast("string"), F.lit(ITEM_VIEWS_LABEL),
                        r["view_count"].cast("string"), F.lit("\n"))
    return _report(ranked, "item_id", 20, 30, line)


def url_report(ranked: DataFrame) -> DataFrame:
    """URL leaderboard per window from ``window_end, rank, url, view_count`` rows."""
    def line(r):
        return F.concat(F.lit("No"), r["rank"].cast("string"), F.lit(":  URL="), r["url"],
                        F.lit("  " + URL_TRAFFIC_LABEL), r["view_count"].cast("string"),
                        F.lit("\n"))
    return _report(ranked, "url", 23, 36, line)
