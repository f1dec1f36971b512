"""Traffic monitoring jobs over the arrival stream of raw lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators import monitoring as mon
from botsieve.operators import parse
from botsieve.session import materialize, scratch_dir, stages_removed
from botsieve.sources import tables

#: The morning after the traffic, when the oldest entries have expired.
DEFAULT_AS_OF = dt.datetime(2026, 3, 17, 3, 0, tzinfo=dt.timezone.utc)


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.access_lines(spark, tables_dir)
    return parse.split_access_lines(lines.withColumn("batch_end", mon.batch_end(F.col("arrived_at"))))


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = _split(spark, tables_dir)
    return mon.server_metrics(parse.accepted_lines(split, keep=("line_id", "batch_end")))


def requests_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines per server in each 3 s arrival batch, static requests included."""
    return _metrics(spark, tables_dir).select("batch_end", "server_addr", "requests")


def last_active_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir).select("batch_end", "server_addr", "active_connections")


def traffic_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (batch, server): requests, last active connections and the batch's line count."""
    return mon.batch_traffic(_split(spark, tables_dir))


def monitoring_expiry(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Monitoring entries still kept at ``as_of``; the others are removed from the stored table.

    Each arrival batch stores a throughput record, which also replaces the latest entry, and a
    snapshot if any of its lines parses. All live for 24 hours.
    """
    now = F.lit(as_of).cast("timestamp")
    batches = _split(spark, tables_dir).groupBy("batch_end").agg(
        F.count("*").alias("lines"), F.count_if(F.col("reason").isNull()).alias("accepted")
    ).where(F.col("batch_end") <= now)
    last = batches.agg(F.max_by(F.struct("batch_end", "lines"), "batch_end").alias("b")).where("b is not null")
    entries = (batches.select(F.lit("throughput").alias("kind"), "batch_end", "lines")
               .unionByName(batches.where("accepted > 0").select(
                   F.lit("snapshot").alias("kind"), "batch_end", F.col("accepted").alias("lines")))
               .unionByName(last.select(F.lit("latest").alias("kind"), "b.batch_end", "b.lines")))
    expires_at = F.col("batch_end") + F.make_interval(secs=F.lit(mon.RETENTION_SECONDS))
    with stages_removed(spark):
        stored = materialize(entries.select("kind", "batch_end", expires_at.alias("expires_at"), "lines"))
        kept = scratch_dir(spark, "monitoring")
        stored.where(F.col("expires_at") > now).write.parquet(kept)
    return spark.read.parquet(kept)


def server_snapshot_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.snapshot_json(_metrics(spark, tables_dir)).select("batch_end", "snapshot")
