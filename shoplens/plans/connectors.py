"""Connector jobs: labelled console inspection and Kafka replay/consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import scratch_path
from shoplens.sources.tables import read_table
from shoplens.streaming.sinks import labelled_console, publish_lines
from shoplens.streaming.sources import kafka_lines
from shoplens.streaming.windows import start_hot_items

def _line_of(name: str):
    """How each feed is rendered as one line of text for inspection."""
    if name in ("behavior_log", "access_log", "login_log"):
        return F.col("value")
    if name == "order_log":
        return F.concat_ws(",", "order_id", "event_type", "tx_id", "event_time")
    return F.concat_ws(",", "tx_id", "pay_channel", "event_time")


FEEDS = ("behavior_log", "access_log", "login_log", "order_log", "receipt_log")


def labelled(df: DataFrame, label: str, line) -> DataFrame:
    """``label, seq, line``: any feed or intermediate result tagged for inspection."""
    return df.select(F.lit(label).alias("label"), "seq", line.alias("line"))


def labelled_console_echo(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """Write every row of every feed as text under its label and return all labelled rows.

    The lines go to one text file set in the shared scratch folder, written by all
    tasks.  The first ``rows`` of each feed are printed on the console; 0 prints none.
    """
    out = None
    for name in FEEDS:
        tagged = labelled(read_table(spark, root, name), name, _line_of(name))
        if rows:
            labelled_console(tagged.drop("label"), name, rows=rows)
        out = tagged if out is None else out.unionByName(tagged)
    out.select(F.concat_ws("> ", "label", "line")).write.text(scratch_path(spark, "echo"))
    return out


def kafka_publish_behavior_lines(spark: SparkSession, root: str, brokers: str,
                                 topic: str) -> DataFrame:
    """Publish every behaviour line, malformed ones included, to ``topic``; return them."""
    return publish_lines(read_table(spark, root, "behavior_log").select("seq", "value"),
                         brokers, topic)


def kafka_hot_items(spark: SparkSession, brokers: str, topic: str, ranking_path: str,
                    checkpoint: str, report_path: str | None = None,
                    starting_offsets: str = "latest"):
    """The live hot items job reading behaviour lines from ``topic`` (latest offset first)."""
    lines = kafka_lines(spark, brokers, topic, starting_offsets)
    return start_hot_items(lines, ranking_path, checkpoint, report_path,
                           trigger={"processingTime": "5 seconds"})
