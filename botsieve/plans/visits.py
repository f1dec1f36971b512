"""Visits of clients, from their first request over searches to a booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.plans.pipeline import BatchOutputs, preprocess_and_detect
from botsieve.session import scratch_dir

#: A client that is silent for so long comes back for a new visit.
VISIT_GAP_SECONDS = 1_800


def client_visits(records: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """One row per visit: remote_addr, session_id, started, first_search and last_booking (both NULL without any).

    A client is an address with a session id; a missing one counts as a value. Its records are
    first reduced to one row per second, so a client with very many requests makes no large group.
    """
    at = F.col("event_time")
    when = lambda behavior: F.when(F.col("behavior_type") == behavior, at)
    seconds = records.where(at.isNotNull()).groupBy("remote_addr", "session_id", "event_time").agg(
        F.max(when("Query")).alias("searched"), F.max(when("Book")).alias("booked"))
    # Times are whole seconds. With half a second less, a record exactly one gap later is outside the window.
    visit = F.session_window("event_time", f"{gap_seconds * 1000 - 500} milliseconds")
    return seconds.groupBy("remote_addr", "session_id", visit).agg(
        F.min("event_time").alias("started"), F.min("searched").alias("first_search"), F.max("booked").alias("last_booking")
    ).drop("session_window")


def funnel(visits: DataFrame, crawlers: DataFrame) -> DataFrame:
    """Visits per hour in which they began, how many searched and booked, with the addresses of ``crawlers`` apart."""
    marked = visits.join(crawlers.select("remote_addr", F.lit(True).alias("crawler")).distinct(), "remote_addr", "left")
    searched, booked = F.col("first_search").isNotNull(), F.col("last_booking").isNotNull()
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("started") / 3600) * 3600)
    return marked.groupBy(hour.alias("hour"), F.coalesce("crawler", F.lit(False)).alias("crawler")).agg(
        F.count("*").alias("visits"), F.count_if(searched).alias("searched"), F.count_if(booked).alias("booked"),
        F.count_if(F.col("last_booking") >= F.col("first_search")).alias("booked_after_search"))


def visit_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw lines: how many visits search, and how many of them go on to book, crawlers apart from other clients."""
    out = BatchOutputs(scratch_dir(spark, "batch"))
    crawlers = preprocess_and_detect(spark, tables_dir, out)
    return funnel(client_visits(spark.read.parquet(out.path("processed"))), crawlers)
