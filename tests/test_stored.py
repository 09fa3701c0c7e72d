"""Steps written to the scratch folder leave no shuffle files on the executors' disks."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.session import SHUFFLE_CLEANUP, stored


def shuffle_bytes(spark) -> int:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    files = [blocks.apply(i) for i in range(blocks.size())]
    return sum(f.length() for f in files if f.getName().startswith("shuffle_"))


def test_a_stored_step_frees_its_shuffles(spark):
    before, setting = shuffle_bytes(spark), spark.conf.get(SHUFFLE_CLEANUP)
    rows = spark.range(200_000).withColumn("k", F.col("id") % 7).repartition(4, "k")
    kept = stored(rows.groupBy("id").agg(F.max("k").alias("k")), "test")
    assert shuffle_bytes(spark) <= before + 10_000
    assert (kept.count(), rows.count()) == (200_000, 200_000)     # the source can be run again
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
