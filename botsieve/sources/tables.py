"""Batch readers for the tables a deployment keeps in one folder.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder that
the caller passes in. Schemas are declared, never inferred, so a malformed
file fails fast instead of silently changing column types.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw log lines and processed search lines share this shape.
LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

BLACKLIST_BACKUP_SCHEMA = T.StructType([
    T.StructField("key_exp_time", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def table_state(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> tuple:
    """Names, sizes and times of the files of some tables. It changes whenever one of the tables is written."""
    state = []
    for name in names:
        place = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        for file in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place):
            state.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(state)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder, or no rows when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def spread(df: DataFrame, key: str = "line_id") -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores over all of them.

    Parsing a line is CPU-bound, and a table stored in a few large row groups
    scans as a few tasks. Hash-partitioning on the line id (deterministic, so
    a retried task sees the same rows) puts every core to work. Large inputs
    already scan as many more splits than there are cores and are left alone,
    so this never adds a shuffle at scale.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw access-log lines: line_id, source_partition, arrived_at, value."""
    return spread(read_table(spark, tables_dir, "access_lines", LINE_SCHEMA))


def search_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed search lines in the 19-field transport format."""
    return spread(read_table(spark, tables_dir, "search_records", LINE_SCHEMA))


def booking_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed booking lines in the 19-field transport format."""
    return spread(read_table(spark, tables_dir, "booking_records", LINE_SCHEMA))


def blacklist_backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "blacklist_backup", BLACKLIST_BACKUP_SCHEMA)
