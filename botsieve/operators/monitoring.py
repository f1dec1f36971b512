"""Traffic monitoring per micro-batch of arriving lines.

Batches are fixed bins of arrival time (3 s by default), the same grouping a
stream with a 3 s trigger produces. Counts per server are plain aggregates
with map-side combining, and no batch is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.text import parse_event_time
from botsieve.operators.parse import ACCESS_FIELDS

BATCH_SECONDS = 3
RETENTION_SECONDS = 86_400


def batch_end(arrived_at: Column, seconds: int = BATCH_SECONDS) -> Column:
    micros = F.unix_micros(arrived_at)
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(micros / step) * step + step)


def server_metrics(parsed: DataFrame, *keys: str) -> DataFrame:
    """Requests and last active connection count for each combination of ``keys``.

    ``parsed`` are accepted lines with time_iso8601 and connection_active. The
    last count is that of the greatest (event time, count); lines without an
    event time rank below all others. Both are packed into one number, since
    Spark sorts all rows to find the greatest struct.
    """
    keys = keys or ("batch_end", "server_addr")
    micros = F.coalesce(F.unix_micros(parse_event_time(F.col("time_iso8601"))), F.lit(-(2**62)))
    count = F.col("connection_active").cast("long") + 2**31
    packed = micros.cast("decimal(20,0)") * F.lit(2**32).cast("decimal(10,0)") + count.cast("decimal(10,0)")
    last = F.pmod(F.col("last"), F.lit(2**32).cast("decimal(10,0)")).cast("long") - 2**31
    return (parsed.groupBy(*keys).agg(F.count("*").alias("requests"), F.max(packed).alias("last"))
            .select(*keys, "requests", last.cast("int").alias("active_connections")))


def _metrics_of_all(split: DataFrame, *keys: str) -> DataFrame:
    """``server_metrics`` of the accepted lines, and one row of rejected ones, from one pass over the split lines."""
    accepted = F.col("reason").isNull()
    named = {n: F.when(accepted, F.get("fields", F.lit(ACCESS_FIELDS.index(n)))) for n in ("server_addr", "time_iso8601")}
    lines = split.select(*keys, "connection_active", accepted.alias("accepted"), *[c.alias(n) for n, c in named.items()])
    return server_metrics(lines, *keys, "accepted", "server_addr")


def batch_traffic(split: DataFrame) -> DataFrame:
    """``server_metrics`` with source_count, all lines of the batch. Lines that do not parse count in source_count only."""
    metrics = _metrics_of_all(split, "batch_end")
    return (metrics.withColumn("source_count", F.sum("requests").over(Window.partitionBy("batch_end")))
            .where("accepted").drop("accepted"))


def by_server(column: str) -> Column:
    """Map from server to a column, over the accepted lines."""
    return F.map_from_entries(F.collect_list(F.when(F.col("accepted"), F.struct("server_addr", column))))


def traffic_summary(split: DataFrame) -> DataFrame:
    """One row for a whole micro-batch: source_count, servers_count_map and, if any line parses, its JSON snapshot."""
    maps = _metrics_of_all(split).agg(F.coalesce(F.sum("requests"), F.lit(0)).alias("source_count"),
                                      by_server("requests").alias("serversCountMap"),
                                      by_server("active_connections").alias("activeNumMap"))
    snapshot = F.when(F.size("serversCountMap") > 0, F.to_json(F.struct("activeNumMap", "serversCountMap")))
    return maps.select("source_count", F.col("serversCountMap").alias("servers_count_map"), snapshot.alias("snapshot"))


def snapshot_json(metrics: DataFrame, retention_seconds: int = RETENTION_SECONDS) -> DataFrame:
    """One JSON snapshot per batch with both per-server maps, and its expiry."""
    agg = metrics.groupBy("batch_end").agg(
        F.map_from_entries(F.collect_list(F.struct("server_addr", "active_connections"))).alias("activeNumMap"),
        F.map_from_entries(F.collect_list(F.struct("server_addr", "requests"))).alias("serversCountMap"))
    return agg.select("batch_end", F.to_json(F.struct("activeNumMap", "serversCountMap")).alias("snapshot"),
                      (F.col("batch_end") + F.make_interval(secs=F.lit(retention_seconds))).alias("expires_at"))
