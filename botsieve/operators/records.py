"""Processed records and their 19-field text transport format.

A processed record travels between the preprocessing and the detection jobs
as one line of 19 fields joined by ``#CS#``: payloads as JSON objects, labels
by name and every missing or empty value as the text ``NULL``. Export and
import are exact inverses up to that NULL convention, with one exception: where
a text field holds the separator, or ends so that it would run into one, the
separator's ``#`` is written as ``%23`` and stays so. In payloads it is written
as a JSON escape, which import undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsieve.functions.paths import parse_json_object
from botsieve.functions.text import parse_event_time, split_fields
from botsieve.operators.extraction import apart
from botsieve.operators.payload_schema import (BOOKING_FIELDS, BOOKING_PAYLOAD, SEARCH_FIELDS,
                                               SEARCH_PAYLOAD)

SEPARATOR = "#CS#"
FIELD_COUNT = 19
NULL_TEXT = "NULL"

# Text positions of the transport format, in order.
TRANSPORT_FIELDS = [
    "source_data", "request_method", "request", "remote_addr", "http_user_agent",
    "time_iso8601", "server_addr", "high_frq_ip", "flight_type", "behavior_type",
    "travel_type", "flight_date", "dep_city", "arr_city", "session_id", "user_id",
    "query_payload", "book_payload", "http_referrer",
]


def json_object(col: Column, schema: T.StructType) -> Column:
    """Parse a JSON object into a struct; NULL when the text is not a JSON object."""
    return parse_json_object(col, schema)


def payload_columns(payload: Column, prefix: str, names: list[str]) -> list[Column]:
    return [payload[n].alias(f"{prefix}{n}") for n in names]


def split_processed_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Add ``fields`` (the split line) and ``field_count`` to processed lines."""
    fields = split_fields(F.col("value"), SEPARATOR)
    return lines.select(*keep, "value", fields.alias("fields")).withColumn(
        "field_count", F.size("fields"))


def reject_processed_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not have exactly 19 fields, with the count found."""
    return (split_processed_lines(lines)
            .where(F.col("field_count") != FIELD_COUNT)
            .select("line_id", F.col("field_count").cast("int"), "value"))


def import_processed_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """19-field lines to typed records after the columns of ``keep``; other lines are left out.

    Text fields are kept as written, including the text NULL, which counts as
    an ordinary value downstream. The search payload is read from field 16 and
    the booking payload from field 17; both are NULL unless the field holds a
    JSON object.
    """
    split = split_processed_lines(lines, keep).where(F.col("field_count") == FIELD_COUNT)
    f = F.col("fields")

    def text(i: int) -> Column:
        return F.get(f, i)

    query = json_object(F.when(text(16) != NULL_TEXT, text(16)), SEARCH_PAYLOAD)
    book = json_object(F.when(text(17) != NULL_TEXT, text(17)), BOOKING_PAYLOAD)
    return split.select(
        *keep,
        text(1).alias("request_method"),
        text(2).alias("request"),
        text(3).alias("remote_addr"),
        text(4).alias("http_user_agent"),
        text(5).alias("time_iso8601"),
        parse_event_time(text(5)).alias("event_time"),
        text(6).alias("server_addr"),
        (text(7) == "true").alias("high_frq_ip"),
        text(8).alias("flight_type"),
        text(9).alias("behavior_type"),
        text(10).alias("travel_type"),
        text(11).alias("flight_date"),
        text(12).alias("dep_city"),
        text(13).alias("arr_city"),
        text(14).alias("session_id"),
        text(15).alias("user_id"),
        *payload_columns(query, "query_", SEARCH_FIELDS),
        *payload_columns(book, "book_", BOOKING_FIELDS),
        text(18).alias("http_referrer"),
    )


def _as_text(col: Column) -> Column:
    whole = F.when(col.contains("#CS"), F.regexp_replace(col, r"#CS(?=#|\z)", "%23CS")).otherwise(col)
    return F.when(col.isNull() | (col == ""), F.lit(NULL_TEXT)).otherwise(whole)


def _as_json(payload: Column) -> Column:
    return F.coalesce(F.replace(F.to_json(payload), F.lit("#CS"), F.lit("\\u0023CS")), F.lit(NULL_TEXT))


def payload_struct(prefix: str, schema: T.StructType) -> Column:
    """Re-nest flattened payload columns; NULL when every field is NULL."""
    cols = [F.col(f"{prefix}{f.name}").alias(f.name) for f in schema.fields]
    all_null = None
    for f in schema.fields:
        term = F.col(f"{prefix}{f.name}").isNull()
        all_null = term if all_null is None else (all_null & term)
    return F.when(~all_null, F.struct(*cols))


def transport_line() -> Column:
    """A record's 19-field line; NULL or empty fields are written as NULL.

    ``concat_ws`` skips NULL arguments, so every field is made non-NULL first
    and the field count stays 19.
    """
    query = payload_struct("query_", SEARCH_PAYLOAD)
    book = payload_struct("book_", BOOKING_PAYLOAD)
    parts = [
        F.lit(NULL_TEXT),
        _as_text(F.col("request_method")),
        _as_text(F.col("request")),
        _as_text(F.col("remote_addr")),
        _as_text(F.col("http_user_agent")),
        _as_text(F.col("time_iso8601")),
        _as_text(F.col("server_addr")),
        F.when(F.col("high_frq_ip"), F.lit("true")).otherwise(F.lit("false")),
        _as_text(F.col("flight_type")),
        _as_text(F.col("behavior_type")),
        _as_text(F.col("travel_type")),
        _as_text(F.col("flight_date")),
        _as_text(F.col("dep_city")),
        _as_text(F.col("arr_city")),
        _as_text(F.col("session_id")),
        _as_text(F.col("user_id")),
        _as_json(query),
        _as_json(book),
        _as_text(F.col("http_referrer")),
    ]
    return apart(F.concat_ws(SEPARATOR, *parts))


def export_processed_lines(records: DataFrame) -> DataFrame:
    """Records to 19-field lines."""
    return records.select("line_id", transport_line().alias("line"))


def route_lines(records: DataFrame, line: Column | None = None) -> DataFrame:
    """Lines of search records under topic 'search' and of bookings under 'booking'; others go nowhere.

    ``line`` is a ``transport_line`` made before, if there is one.
    """
    behavior = F.col("behavior_type")
    topic = F.when(behavior == "Query", "search").otherwise("booking")
    return records.where(behavior.isin("Query", "Book")).select(
        "line_id", topic.alias("topic"), (transport_line() if line is None else line).alias("line"))
