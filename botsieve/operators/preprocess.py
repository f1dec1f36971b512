"""Preprocessing of raw access lines into processed records.

One narrow pass per line (after the known-bad address join): parse, drop
static requests, decode cookies, mask personal numbers, label, extract the
search or booking payload and assemble the processed record. Rejected lines
are kept with a reason instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.masking import mask_personal_numbers
from botsieve.functions.params import cookie_value
from botsieve.functions.text import parse_event_time
from botsieve.operators import classify as cls
from botsieve.operators import parse
from botsieve.operators.extraction import Extractor, add_in_steps
from botsieve.operators.payload_schema import BOOKING_FIELDS, SEARCH_FIELDS
from botsieve.operators.records import transport_line
from botsieve.sources.rules import RuleSnapshot

SESSION_COOKIE = "JSESSIONID"
USER_COOKIE = "userId4logCookie"

RECORD_COLUMNS = [
    "line_id", "event_time", "request_method", "request", "remote_addr", "http_user_agent",
    "server_addr", "high_frq_ip", "flight_type", "behavior_type", "travel_type", "flight_date",
    "dep_city", "arr_city", "session_id", "user_id", "http_referrer",
    *[f"query_{n}" for n in SEARCH_FIELDS], *[f"book_{n}" for n in BOOKING_FIELDS],
]


@dataclass(frozen=True)
class CookieNames:
    session: str = SESSION_COOKIE
    user: str = USER_COOKIE


def cookie_columns(names: CookieNames = CookieNames()) -> dict[str, Column]:
    """session_id and the unmasked raw_user_id, each from its cookie."""
    header = F.col("http_cookie")
    return {"session_id": cookie_value(header, names.session), "raw_user_id": cookie_value(header, names.user)}


def with_cookies(df: DataFrame, names: CookieNames = CookieNames()) -> DataFrame:
    return df.withColumns(cookie_columns(names))


def label_columns(snapshot: RuleSnapshot) -> dict[str, Column]:
    flight, behavior = cls.classify(F.col("request"), snapshot.classify_patterns)
    return {"flight_type": flight, "behavior_type": behavior,
            "travel_type": cls.travel_type_from_referrer(F.col("http_referer"))}


def with_labels(df: DataFrame, snapshot: RuleSnapshot) -> DataFrame:
    return df.withColumns(label_columns(snapshot))


def itinerary(search: Column, booking: Column) -> tuple[Column, Column, Column]:
    """Flight date, origin and destination: the search payload's, else the booking's legs joined."""
    def pick(s_name: str, b_name: str) -> Column:
        return (F.when(search.isNotNull(), search[s_name])
                .when(booking.isNotNull(), F.array_join(booking[b_name], "")))
    return pick("flightDate", "flightDate"), pick("depCity", "depCity"), pick("arrCity", "arrCity")


class RecordColumns:
    """The columns of processed records, compiled from one rule snapshot.

    They belong to no DataFrame, so a stream uses them for every micro-batch until the rules change.
    """

    def __init__(self, snapshot: RuleSnapshot, cookie_names: CookieNames = CookieNames()):
        self.snapshot = snapshot
        self.cookie_names = cookie_names

    @cached_property
    def is_static(self) -> Column:
        return cls.is_static(F.col("request"), self.snapshot.filter_patterns)

    @cached_property
    def labels(self) -> dict[str, Column]:
        return cookie_columns(self.cookie_names) | label_columns(self.snapshot)

    @cached_property
    def payloads(self) -> list[dict[str, Column]]:
        """Steps that add search_payload and booking_payload."""
        extractor, behavior = Extractor(self.snapshot.extraction_rules), F.col("behavior_type")
        return [
            *extractor.search_inputs(),
            {"search_payload": F.when(behavior == "Query", extractor.search_payload())},
            *extractor.booking_inputs(),
            {"booking_raw": F.when(behavior == "Book", extractor.booking_raw())},
            {"booking_payload": extractor.booking_payload()},
        ]

    @cached_property
    def record(self) -> list[Column]:
        """The processed record, with time_iso8601 kept for the transport format."""
        search, booking = F.col("search_payload"), F.col("booking_payload")
        flight_date, dep, arr = itinerary(search, booking)
        as_they_are = ["request_method", "request", "remote_addr", "http_user_agent", "server_addr",
                       "high_frq_ip", "flight_type", "behavior_type", "travel_type"]
        return [
            F.col("line_id"),
            parse_event_time(F.col("time_iso8601")).alias("event_time"),
            *map(F.col, as_they_are),
            flight_date.alias("flight_date"), dep.alias("dep_city"), arr.alias("arr_city"),
            F.col("session_id"),
            mask_personal_numbers(F.col("raw_user_id")).alias("user_id"),
            F.col("http_referer").alias("http_referrer"),
            *[search[n].alias(f"query_{n}") for n in SEARCH_FIELDS],
            *[booking[n].alias(f"book_{n}") for n in BOOKING_FIELDS],
            F.col("time_iso8601"),
        ]

    @cached_property
    def transport_line(self) -> Column:
        return transport_line()


class Preprocess:
    """The preprocessing plan over split lines and the columns of one rule snapshot."""

    def __init__(self, split: DataFrame, columns: RecordColumns, bad_addresses: DataFrame):
        self.columns = columns
        self.bad_addresses = bad_addresses
        self.split = split
        self.rejects = parse.rejected_lines(self.split)
        self.parsed = parse.accepted_lines(self.split)

    def kept(self) -> DataFrame:
        """Parsed lines whose request is not static."""
        return self.parsed.where(~self.columns.is_static)

    def records(self) -> DataFrame:
        """Processed records, with time_iso8601 kept for the transport format."""
        df = cls.flag_known_bad(self.kept().withColumns(self.columns.labels), self.bad_addresses)
        return add_in_steps(df, self.columns.payloads).select(*self.columns.record)
