"""Streaming sources: feed files arriving in a folder, or a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "seq bigint, value string"
ORDER_SCHEMA = "seq bigint, order_id bigint, event_type string, tx_id string, event_time bigint"
RECEIPT_SCHEMA = "seq bigint, tx_id string, pay_channel string, event_time bigint"


def file_feed(spark: SparkSession, folder: str, schema: str = LINE_SCHEMA,
              files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of one feed as they land in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def kafka_lines(spark: SparkSession, brokers: str, topic: str,
                starting_offsets: str = "latest") -> DataFrame:
    """Raw lines from a Kafka topic as ``seq, value``.

    ``value`` is the record value decoded as UTF-8.  ``seq`` orders records
    by arrival: the offset within the partition, with the partition number in
    the top bits so records of different partitions never collide.  Needs the
    Spark Kafka connector on the classpath.
    """
    options = {"kafka.bootstrap.servers": brokers, "subscribe": topic, "startingOffsets": starting_offsets}
    return numbered_records(spark.readStream.format("kafka").options(**options).load())


def numbered_records(records: DataFrame) -> DataFrame:
    """``seq, value`` of messages with ``partition``, ``offset`` and a binary ``value``."""
    seq = F.shiftleft(F.col("partition").cast("bigint"), 40) + F.col("offset")
    return records.select(seq.alias("seq"), F.col("value").cast("string").alias("value"))


def text_feed(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of text files as they land in ``folder``, oldest file first, as ``value, piece``.

    A line ends at a line feed only.  ``piece`` orders the pieces that files are read in: by
    the file's modification time and name, then by place.  A stream cannot number its lines;
    :func:`shoplens.streaming.ingest.start_landing` does so batch by batch.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).select("value", F.struct(
        "_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_block_start").alias("piece"))
