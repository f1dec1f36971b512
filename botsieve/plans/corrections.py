"""Crawler verdicts that a stream gets wrong because it does not wait for late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.operators.records import import_processed_lines
from botsieve.plans import detect
from botsieve.session import materialize
from botsieve.sources import rules as rules_mod
from botsieve.sources import tables

#: Seconds that the stream waits for late records.
DELAY_SECONDS = 30
KEY = ["hit_time", "remote_addr", "flow_id"]
#: What arrival order and window features are made from. Only this much of a record is sorted and stored.
USED = ["line_id", "arrived_at", "event_time", "remote_addr", "request", "http_user_agent", "session_id", "dep_city", "arr_city"]


def latest_before(rows: DataFrame, value: str, *order: str) -> DataFrame:
    """Add ``latest``, the largest ``value`` of all rows that come before in the order; the first row has NULL.

    Rows are cut into ranges of that order of about equal size. Each is worked on by itself, and
    takes over the largest value of the ranges before it.
    """
    ranges = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    tops = ranges.groupBy("_range").agg(F.max(value).alias("_top"))
    earlier = F.max("_top").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = ranges.join(F.broadcast(tops.select("_range", earlier.alias("_earlier"))), "_range")  # one row for each range
    return joined.select(*rows.columns, F.greatest(F.max(value).over(within), "_earlier").alias("latest"))


def over_limit_scores(found: detect.Detection) -> DataFrame:
    """The highest score over the limit for each time, address and flow."""
    return (found.offending_groups().select("remote_addr", F.explode("verdicts").alias("v")).where("v.is_up_limited")
            .groupBy(F.col("v.hit_time").alias("hit_time"), "remote_addr", "v.flow_id").agg(F.max("v.flow_score").alias("score")))


def late_verdict_corrections(spark: SparkSession, tables_dir: str, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Hits that only the late records show ('missed'), and hits that vanish with them ('wrong').

    A record is late if an earlier arrival is more than ``delay_seconds`` ahead of it in event time.
    Features are counted anew without the late records, as the stream counts them.
    """
    lines = tables.search_lines(spark, tables_dir)
    records = import_processed_lines(lines, keep=("line_id", "arrived_at")).where(F.col("event_time").isNotNull())
    placed = materialize(latest_before(records.select(*USED), "event_time", "arrived_at", "line_id"))
    is_late = F.unix_seconds("latest") - F.unix_seconds("event_time") > delay_seconds
    on_time = placed.where(~F.coalesce(is_late, F.lit(False)))
    rules = rules_mod.load_detection_rules(spark, tables_dir)
    whole, streamed = (over_limit_scores(detect.Detection(part, rules)) for part in (placed, on_time))
    both = whole.join(streamed.withColumnRenamed("score", "streamed"), KEY, "full")
    return both.where(F.col("score").isNull() | F.col("streamed").isNull()).select(
        *KEY, F.when(F.col("streamed").isNull(), "missed").otherwise("wrong").alias("change"),
        F.round(F.coalesce("score", "streamed"), 4).alias("flow_score"))
