"""Stored rows take little disk and leave nothing behind on the executors."""

import os
import re
import time

from pyspark.sql import functions as F

from botsieve.session import SHUFFLE_CLEANUP, materialize, scratch_dir, store


def _shuffled_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in re.findall(r"shuffle_\d+_\d+_\d+\.data", files.mkString(" "))}


def test_stored_rows_leave_nothing_shuffled(spark):
    before = _shuffled_files(spark)
    rows = materialize(spark.range(1000).repartition(7).groupBy((F.col("id") % 10).alias("k")).count())
    assert rows.count() == 10
    until = time.monotonic() + 20
    while (left := _shuffled_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.2)
    assert len(left) <= 1  # counting the rows has shuffled once itself
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_stored_rows_take_less_disk_than_written_ones(spark):
    def size(folder):
        return sum(e.stat().st_size for e in os.scandir(folder.removeprefix("file:")) if e.name.endswith(".parquet"))

    rows = spark.range(0, 20_000, 1, 1).select("id", F.concat_ws(" ", *(F.hash("id", F.lit(k)) % 5000 for k in range(20))).alias("text"))
    written, stored = scratch_dir(spark, "test"), scratch_dir(spark, "test")
    rows.write.parquet(written)
    store(rows, stored)
    staged = materialize(rows)
    assert size(stored) < 0.8 * size(written)
    assert size(os.path.dirname(staged.inputFiles()[0].replace("file://", ""))) < 0.8 * size(written)
    assert spark.read.parquet(stored).exceptAll(rows).isEmpty()
