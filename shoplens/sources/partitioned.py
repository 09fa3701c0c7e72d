"""Partitioned Parquet tables kept current by replacing only the partitions a batch touches.

Spark's dynamic partition overwrite rewrites just the partitions present in
the written DataFrame.  :func:`replace_rows` builds the new content of each
touched partition (its old rows minus the replaced keys, plus the new rows)
in a staging folder first, then overwrites the table's partitions from
there, so a table is never read and overwritten by the same job and a
failed commit can be replayed from the staged files.

An applied-batch log (one small Parquet file per batch, holding the highest
``seq`` it carried) makes batch application idempotent: rows at or below
the logged high-water mark have been applied already.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet.

    A folder without data files counts as nothing written; any other error is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = read_or_none(spark, path)
    return df if df is not None else spark.createDataFrame([], schema)


def high_water_mark(spark: SparkSession, log_path: str) -> int | None:
    """Largest ``seq`` already applied to the table, or None for a fresh table."""
    log = read_or_none(spark, log_path)
    if log is None:
        return None
    return log.agg(F.max("seq_high")).first()[0]


def record_batch(spark: SparkSession, log_path: str, seq_low: int, seq_high: int) -> None:
    """Append one applied-batch entry to the log."""
    spark.createDataFrame([(seq_low, seq_high)], "seq_low bigint, seq_high bigint") \
        .coalesce(1).write.mode("append").parquet(log_path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite exactly the partitions of ``path`` that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def write_together(df: DataFrame, column: str, path: str) -> None:
    """Write one table ``column=<value>`` for each value, from a single run of ``df``.

    ``path`` must not exist; it gets its name when every table is whole, so readers find all of them or none.
    """
    hidden = os.path.join(os.path.dirname(path.rstrip("/")), f"_{uuid.uuid4().hex}")
    df.write.partitionBy(column).parquet(hidden)
    sc = df.sparkSession.sparkContext
    source, target = (sc._jvm.org.apache.hadoop.fs.Path(p) for p in (hidden, path))
    files = source.getFileSystem(sc._jsc.hadoopConfiguration())
    if files.exists(target) or not files.rename(source, target):
        files.delete(source, True)
        raise FileExistsError(path)


def staged(spark: SparkSession, path: str) -> bool:
    """Whether a staging write to ``path`` finished (Spark leaves ``_SUCCESS`` on commit)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def replace_rows(spark: SparkSession, table_path: str, staging_path: str, new_rows: DataFrame,
                 touched_keys: DataFrame, key_cols: list[str], partition_col: str) -> None:
    """Replace every row whose key is in ``touched_keys`` by ``new_rows``.

    ``new_rows`` and ``touched_keys`` carry ``partition_col``; the touched
    partitions are rewritten with their untouched rows kept, all other
    partitions stay as they are.  When ``staging_path`` already holds a
    finished staging write (a commit that failed half way), the commit is
    replayed from it: the table may already be partly updated, so the new
    content must not be derived from it again.
    """
    if not staged(spark, staging_path):
        _stage(spark, table_path, staging_path, new_rows, touched_keys, key_cols, partition_col)
    overwrite_partitions(spark.read.parquet(staging_path), table_path, partition_col)


def _stage(spark: SparkSession, table_path: str, staging_path: str, new_rows: DataFrame,
           touched_keys: DataFrame, key_cols: list[str], partition_col: str) -> None:
    old = read_or_none(spark, table_path)
    if old is not None:
        parts = touched_keys.select(partition_col).distinct()
        old_touched = old.join(parts, partition_col, "left_semi")
        kept = old_touched.join(touched_keys.select(*key_cols, partition_col),
                                [*key_cols, partition_col], "left_anti")
        staged_rows = kept.unionByName(new_rows.select(*old.columns))
    else:
        staged_rows = new_rows
    staged_rows.write.mode("overwrite").parquet(staging_path)
