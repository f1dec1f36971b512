"""Raw access-log lines: split into twelve fields, or quarantine with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.text import split_fields

SEPARATOR = "#CS#"
ACCESS_FIELDS = [
    "time_local", "request", "request_method", "content_type", "request_body", "http_referer",
    "remote_addr", "http_user_agent", "time_iso8601", "server_addr", "http_cookie",
]
FIELD_COUNT = 12


def field_count(fields: Column) -> Column:
    """Number of fields of a split line; NULL without a line."""
    return F.when(fields.isNotNull(), F.size(fields))


def split_access_lines(lines: DataFrame) -> DataFrame:
    """Decide for every line whether it parses.

    Adds ``fields``, ``field_count``, ``connection_active`` and ``reason`` (NULL for lines
    that parse, else 'field_count' or 'connection_count'). The connection count
    must be a decimal integer in int range, optionally signed, with no white
    space.

    Each line is split once. The fields come from a generator, because a filter on a
    column is moved down to the scan, and would split the line again for each field it reads.
    """
    conn = F.get("fields", F.lit(FIELD_COUNT - 1))
    conn_int = F.when(conn.rlike(r"^[+-]?[0-9]+\z"), conn.try_cast("int"))
    return (lines.select("*", F.inline(F.array(F.struct(split_fields(F.col("value"), SEPARATOR).alias("fields")))))
            .withColumn("field_count", field_count(F.col("fields")))
            .withColumn("connection_active",
                        F.when(F.col("field_count") == FIELD_COUNT, conn_int))
            .withColumn("reason",
                        F.when(F.col("field_count") != FIELD_COUNT, F.lit("field_count"))
                        .when(F.col("connection_active").isNull(), F.lit("connection_count"))))


def kept_once(split: DataFrame) -> DataFrame:
    """Split lines to keep in memory for several jobs: the text of a line that parses is only in its fields."""
    return split.select("line_id", "fields", "field_count", "connection_active", "reason",
                        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))


def accepted_lines(split: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parsed lines: the twelve named fields as written and the typed count."""
    return split.where(F.col("reason").isNull()).select(
        *keep, *[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(ACCESS_FIELDS)],
        "connection_active")


def rejected_lines(split: DataFrame) -> DataFrame:
    return split.where(F.col("reason").isNotNull()).select(
        "line_id", "reason", "field_count", "value")


def parse_access_lines(lines: DataFrame) -> DataFrame:
    return accepted_lines(split_access_lines(lines))


def reject_malformed_lines(lines: DataFrame) -> DataFrame:
    return rejected_lines(split_access_lines(lines))
