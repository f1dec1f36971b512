"""Offline reporting views over processed-record text and blacklist text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.text import split_fields
from botsieve.operators.records import FIELD_COUNT, SEPARATOR
from botsieve.sources import tables

REQUEST_VIEW_FIELDS = [
    "requestMethod", "request", "remoteAddr", "httpUserAgent", "timeIso8601", "serverAddr",
    "highFrqIPGroup", "flightType", "behaviorType", "travelType", "flightDate", "depcity", "arrcity",
    "JSESSIONID", "USERID", "queryRequestData", "bookRequestData", "httpReferrer",
]
BLACKLIST_VIEW_FIELDS = ["remoteAddr", "FlowID", "Score", "StrategicID"]


def request_view(lines: DataFrame) -> DataFrame:
    """Text lines of processed records (column ``value``) as the request view.

    Lines with exactly 19 fields are kept; fields 1-18 stay text as written,
    plus criticalCookie = '', StageTag = '' and Spider = 0.
    """
    f = split_fields(F.col("value"), SEPARATOR)
    keep = [c for c in ("line_id",) if c in lines.columns]
    return (lines.select(*keep, f.alias("f")).where(F.size("f") == FIELD_COUNT)
            .select(*keep, *[F.get(F.col("f"), i + 1).alias(n) for i, n in enumerate(REQUEST_VIEW_FIELDS)],
                    F.lit("").alias("criticalCookie"), F.lit("").alias("StageTag"),
                    F.lit(0).alias("Spider")))


def blacklist_view(lines: DataFrame) -> DataFrame:
    """Pipe-separated blacklist text lines (column ``value``); lines without four fields are skipped."""
    f = F.split(F.col("value"), "\\|", -1)
    return (lines.select(f.alias("f")).where(F.size("f") == 4)
            .select(*[F.get(F.col("f"), i).alias(n) for i, n in enumerate(BLACKLIST_VIEW_FIELDS)]))


def load_views(spark: SparkSession, request_lines: DataFrame, blacklist_lines: DataFrame) -> None:
    """Register the views ``request`` and ``blacklist`` for offline SQL."""
    request_view(request_lines).createOrReplaceTempView("request")
    blacklist_view(blacklist_lines).createOrReplaceTempView("blacklist")


def load_view_files(spark: SparkSession, request_path: str, blacklist_path: str) -> None:
    """Register both views from text files (one record or entry per line)."""
    load_views(spark, spark.read.text(request_path), spark.read.text(blacklist_path))


def _views_from_tables(spark: SparkSession, tables_dir: str) -> None:
    load_views(spark, tables.search_lines(spark, tables_dir).select("line_id", "value"),
               tables.blacklist_backup(spark, tables_dir).select("value"))


def offline_views_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register both views and return the request view's rows."""
    _views_from_tables(spark, tables_dir)
    return spark.table("request")


BLACKLISTED_ADDRESS_REQUESTS_SQL = """
SELECT r.remoteAddr, count(*) AS requests, first(b.flows) AS flows
FROM request r
JOIN (SELECT remoteAddr, sort_array(collect_set(FlowID)) AS flows FROM blacklist GROUP BY remoteAddr) b
  ON r.remoteAddr = b.remoteAddr
GROUP BY r.remoteAddr
"""


def blacklisted_address_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed search requests per address that appears in the blacklist view."""
    _views_from_tables(spark, tables_dir)
    return spark.sql(BLACKLISTED_ADDRESS_REQUESTS_SQL)
