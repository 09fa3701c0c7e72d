"""Streaming sinks: replay-safe table writes, labelled console output, Kafka publishing."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_folder(path: str, batch_id: int) -> str:
    """Where the rows of one micro-batch lie."""
    return os.path.join(path, f"batch={batch_id:012d}")


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under ``path/batch=<id>``, replacing an earlier attempt.

    A batch replayed after a failure gets the same id and the same rows, so
    the table holds each result exactly once.
    """
    df.write.mode("overwrite").format(fmt).save(batch_folder(path, batch_id))


def publish_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Like :func:`write_batch`, but readers see all rows of the batch at once or none.

    The rows are written to a hidden folder, which then gets its name.  A batch repeated after a stop has
    the same rows, so if it was published before, that stays.
    """
    target = batch_folder(path, batch_id)
    hidden = os.path.join(path, f"_batch-{batch_id}-{uuid.uuid4().hex}")
    df.write.parquet(hidden)
    jvm = df.sparkSession.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(hidden)
    files = source.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if files.exists(jvm.org.apache.hadoop.fs.Path(target)):
        files.delete(source, True)
    elif not files.rename(source, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not publish {target}")


def read_batches(spark, path: str) -> DataFrame:
    """All rows written by :func:`write_batch` under ``path``."""
    return spark.read.parquet(path).drop("batch")


def labelled_console(df: DataFrame, label: str, checkpoint: str | None = None,
                     rows: int = 20):
    """Print a DataFrame -- batch or streaming, raw or intermediate -- under ``label``.

    A batch DataFrame is shown once; a streaming one starts a console query
    printing every micro-batch, and the query handle is returned.
    """
    labelled = df.select(F.lit(label).alias("label"), "*")
    if not df.isStreaming:
        labelled.show(rows, truncate=False)
        return None
    writer = (labelled.writeStream.format("console").outputMode("append")
              .option("truncate", "false").option("numRows", rows))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def publish_lines(lines: DataFrame, brokers: str, topic: str) -> DataFrame:
    """Publish each line as one keyless Kafka record whose value is the UTF-8 line text.

    Lines are written in ``seq`` order within each task's share; the
    published rows (``seq, value``) are returned.  Publishing again sends
    every line again.  Needs the Spark Kafka connector on the classpath.
    """
    ordered = lines.select("seq", "value").sortWithinPartitions("seq")
    records(ordered).write.format("kafka").options(**{"kafka.bootstrap.servers": brokers, "topic": topic}).save()
    return ordered


def records(lines: DataFrame) -> DataFrame:
    """The keyless messages that ``lines`` become: ``value``, the line's text in UTF-8."""
    return lines.select(F.encode("value", "UTF-8").alias("value"))
