"""Sliding-window behavior features per client address.

Windows are ``[end - size, end)`` for every ``end`` that is a multiple of the
slide since the epoch (9 s windows sliding by 3 s by default). A record counts
in every window that covers its event time, and is scored once, in the window
whose last slide holds it.

The computation is a roll-up, each level an aggregation with map-side partial
aggregation:

1. ``sightings``: four rows for each record, one for what it adds to each kind
   of feature: the page, its session, the agent and the route.
2. ``per_second``: (second, address, kind, request, value) with counts. Event
   times have second precision, so this is the finest grain any feature needs;
   hammering the same page collapses here before the first shuffle. It is stored,
   and is the only level that is.
3. ``per_window``: (window_end, address, kind, request, value), from level 2
   expanded to the ``size / slide`` windows of each second. First all seconds of an
   address that touch the same minute of window ends are brought together, so a
   second travels once and not once for each of its windows.
4. ``per_request``, ``per_address`` and ``per_block``. Each takes the seconds with only those
   keys that it needs, merged before they are expanded. All but the last need nothing from
   outside an address and minute, so they take no further shuffle.

Distinct agents, routes and sessions are rows keyed by their value until they
are counted. No row holds a set of them, so a client that sends a new session
id with every request makes many small rows, spread over all tasks, and not
one that grows with its traffic.

Gaps between critical visits are computed from (second, count) pairs, at
most ``size`` of them per window and key, so sorting them is bounded no
matter how much traffic one client sends. No step groups raw rows of one
client into one task, and counted ones only a minute at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.session import materialize


@dataclass(frozen=True)
class Windowing:
    size_seconds: int = 9
    slide_seconds: int = 3


DEFAULT_WINDOWING = Windowing()

NULL_TEXT = "NULL"


def address_block(addr: Column) -> Column:
    """Text before the second '.', or the whole address when it has fewer dots."""
    dots = F.length(addr) - F.length(F.regexp_replace(addr, "\\.", ""))
    return F.when(dots >= 2, F.substring_index(addr, ".", 2)).otherwise(addr)


def scoring_window_end(event_time: Column, w: Windowing = DEFAULT_WINDOWING) -> Column:
    """End of the window whose last slide holds the event: floor(t/slide)*slide + slide."""
    t = F.unix_seconds(event_time)
    return F.timestamp_seconds(F.floor(t / w.slide_seconds) * w.slide_seconds + w.slide_seconds)


def window_ends(sec: Column, w: Windowing = DEFAULT_WINDOWING) -> Column:
    """Array of the epoch seconds ending every window that covers second ``sec``."""
    first = F.floor(sec / w.slide_seconds) * w.slide_seconds + w.slide_seconds
    last = F.floor((sec + w.size_seconds) / w.slide_seconds) * w.slide_seconds
    return F.when(first <= last, F.sequence(first, last, F.lit(w.slide_seconds).cast("long"))) \
        .otherwise(F.array().cast("array<bigint>"))


def route_text() -> Column:
    """Origin and destination as one text. Sets of texts are told apart by hashing, sets of structs pair by pair."""
    origin, destination = F.coalesce("dep_city", F.lit(NULL_TEXT)), F.coalesce("arr_city", F.lit(NULL_TEXT))
    return F.concat_ws(":", F.length(origin).cast("string"), origin, destination)


#: Windows that end within so many seconds are worked on together.
SPAN_SECONDS = 60


def window_span(end: Column) -> Column:
    """Number of the span that holds a window, from the epoch second of its end."""
    return F.floor(end / SPAN_SECONDS)


PAGE, SESSION, AGENT, ROUTE = "page", "session", "agent", "route"
GROUP = ["remote_addr", "kind", "request", "value"]
#: An address in a window. The span follows from the window; rows that are partitioned by it stay where they are.
PLACE = ["span", "we", "remote_addr"]


def sightings(records: DataFrame) -> DataFrame:
    """Level 1: event_time and the columns of GROUP, one row per record and kind.

    ``records`` needs event_time, remote_addr, request, http_user_agent,
    session_id, dep_city and arr_city. Missing agents, routes and sessions
    count as the text NULL, one value like any other. Only pages and sessions
    name their request, which decides later whether they are critical.
    """
    def seen(kind: str, request: Column, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), request.cast("string").alias("request"), value.cast("string").alias("value"))

    nothing = F.lit(None)
    return records.where(F.col("event_time").isNotNull()).select("event_time", "remote_addr", F.inline(F.array(
        seen(PAGE, F.col("request"), nothing),
        seen(SESSION, F.col("request"), F.coalesce("session_id", F.lit(NULL_TEXT))),
        seen(AGENT, nothing, F.coalesce("http_user_agent", F.lit(NULL_TEXT))),
        seen(ROUTE, nothing, route_text()))))


def _visits() -> Column:
    """(sec, n) pairs of a page; the other kinds need no times."""
    return F.collect_list(F.when(F.col("kind") == PAGE, F.struct("sec", "n")))


def per_second(records: DataFrame) -> DataFrame:
    """Level 2: how often each page, session, agent and route of an address was seen in each second."""
    return (sightings(records).groupBy(F.unix_seconds("event_time").alias("sec"), *GROUP)
            .agg(F.count(F.lit(1)).alias("n")))


def per_window(seconds: DataFrame, w: Windowing = DEFAULT_WINDOWING, keys: list[str] | None = None) -> DataFrame:
    """Level 3: the same in each window, with the sorted (sec, n) pairs of pages as ``visits``.

    Further columns of ``seconds`` are kept; they must follow from those of GROUP. With ``keys``, remote_addr
    and kind among them, only these are kept, and what they do not tell apart is counted together.
    """
    fewer, keys = keys is not None, keys or [c for c in seconds.columns if c not in ("sec", "n")]
    ends = window_ends(F.col("sec"), w)
    spans = F.sequence(window_span(F.array_min(ends)), window_span(F.array_max(ends)))
    placed = seconds.select("sec", "n", *keys, F.explode(spans).alias("span")).repartition("span", "remote_addr")
    if fewer:
        placed = placed.groupBy("span", "sec", *keys).agg(F.sum("n").alias("n"))
    expanded = placed.select("*", F.explode(ends).alias("we")).where(window_span(F.col("we")) == F.col("span"))
    return (expanded.groupBy("span", "we", *keys).agg(F.sum("n").alias("n"), F.sort_array(_visits()).alias("visits"))
            .withColumn("window_end", F.timestamp_seconds("we")))


def per_request(groups: DataFrame, w: Windowing = DEFAULT_WINDOWING) -> DataFrame:
    """Level 4: one row per (window_end, address, request).

    ``groups`` are those of level 3 with a ``critical`` flag. ``in_last_slide`` tells whether the
    request was seen in the window's last slide, which is where its records are scored.
    """
    last = F.element_at("visits", -1)["sec"]
    return groups.where(F.col("kind") == PAGE).select(
        *PLACE, "window_end", "request", "critical", F.col("n").alias("requests"),
        (last >= F.col("we") - w.slide_seconds).alias("in_last_slide"), "visits")


def per_address(groups: DataFrame) -> DataFrame:
    """Level 4: counts and exact distinct counts per (window_end, address).

    Rows are first merged by value: pages have none and collapse to one row per address, and a
    session is critical if one of its pages is. Then each value is one row, and rows are counted.
    """
    def is_kind(kind: str) -> Column:
        return F.col("kind") == kind

    critical_n = F.when(F.col("critical"), F.col("n")).otherwise(0)
    values = groups.groupBy(*PLACE, "window_end", "kind", "value").agg(
        F.sum("n").alias("n"), F.sum(critical_n).alias("critical_n"))
    return values.groupBy(*PLACE, "window_end").agg(
        F.sum(F.when(is_kind(PAGE), F.col("n"))).alias("requests"),
        F.sum(F.when(is_kind(PAGE), F.col("critical_n"))).alias("critical_requests"),
        F.count_if(is_kind(AGENT)).alias("user_agents"),
        F.count_if(is_kind(ROUTE)).alias("routes"),
        F.count_if(is_kind(SESSION) & (F.col("critical_n") > 0)).alias("sessions"))


def blocks_per_window(seconds: DataFrame, w: Windowing = DEFAULT_WINDOWING) -> DataFrame:
    """``per_block`` from level 2: the requests of a block are added up by second before they are expanded."""
    by_second = (seconds.where(F.col("kind") == PAGE).groupBy("sec", address_block(F.col("remote_addr")).alias("block"))
                 .agg(F.sum("n").alias("n")))
    return (by_second.select("block", "n", F.explode(window_ends(F.col("sec"), w)).alias("we"))
            .groupBy("we", F.timestamp_seconds("we").alias("window_end"), "block").agg(F.sum("n").alias("requests")))


def per_block(requests: DataFrame) -> DataFrame:
    return (requests.withColumn("block", address_block(F.col("remote_addr")))
            .groupBy("we", "window_end", "block")
            .agg(F.sum("requests").alias("requests")))


def critical_visits(requests: DataFrame) -> DataFrame:
    """Sorted (sec, n) of critical visits per (window_end, address), pages merged."""
    return (requests.where(F.col("critical"))
            .select(*PLACE, "window_end", F.explode("visits").alias("v"))
            .groupBy(*PLACE, "window_end", F.col("v.sec").alias("sec"))
            .agg(F.sum("v.n").alias("n"))
            .groupBy(*PLACE, "window_end")
            .agg(F.sort_array(F.collect_list(F.struct("sec", "n"))).alias("visits")))


# --- Gap arithmetic over sorted (sec, n) arrays with distinct seconds ---------------------


def visit_total(visits: Column) -> Column:
    return F.aggregate(visits, F.lit(0).cast("long"), lambda acc, v: acc + v["n"])


def _step_gaps(visits: Column) -> Column:
    """Differences between consecutive distinct seconds."""
    return F.transform(F.slice(visits, 2, F.greatest(F.size(visits) - 1, F.lit(0))),
                       lambda v, i: v["sec"] - F.get(visits, i)["sec"])


def min_gap(visits: Column) -> Column:
    """Smallest gap between consecutive visits; 0 on a repeated second; NULL below two."""
    total = visit_total(visits)
    repeated = F.exists(visits, lambda v: v["n"] > 1)
    return (F.when(total < 2, F.lit(None).cast("long"))
            .when(repeated, F.lit(0).cast("long"))
            .otherwise(F.array_min(_step_gaps(visits)).cast("long")))


def min_gap_legacy(visits: Column) -> Column:
    """As ``min_gap`` but 0 with fewer than three visits (and with none)."""
    total = F.coalesce(visit_total(visits), F.lit(0))
    return F.when(total < 3, F.lit(0).cast("long")).otherwise(min_gap(visits))


def gap_list(visits: Column) -> Column:
    """All consecutive gaps in time order, a repeated second giving zeros."""
    steps = _step_gaps(visits)
    return F.flatten(F.transform(visits, lambda v, i: F.concat(
        F.array_repeat(F.lit(0).cast("long"), (v["n"] - 1).cast("int")),
        F.when(i < F.size(steps), F.array(F.get(steps, i).cast("long")))
        .otherwise(F.array().cast("array<bigint>")),
    )))


def short_gaps(visits: Column, limit_seconds: float) -> Column:
    """Number of consecutive gaps strictly below ``limit_seconds``."""
    repeats = F.aggregate(visits, F.lit(0).cast("long"), lambda acc, v: acc + v["n"] - 1)
    steps = F.size(F.filter(_step_gaps(visits), lambda g: g < F.lit(limit_seconds)))
    zero_counts = F.lit(0 < limit_seconds)
    return (F.when(zero_counts, repeats).otherwise(F.lit(0).cast("long")) + steps).cast("long")


# --- Feature tables -------------------------------------------------------------------------


@dataclass
class FeatureTables:
    """The roll-up levels of one feature computation."""

    requests: DataFrame
    addresses: DataFrame
    blocks: DataFrame
    visits: DataFrame


def batch_tables(records: DataFrame, critical: Column, w: Windowing = DEFAULT_WINDOWING) -> FeatureTables:
    """All roll-up levels of records, with the flag ``critical``.

    What happened in each second is computed once and stored (see ``botsieve.session.materialize``),
    so the source is scanned and parsed a single time.
    """
    seconds = materialize(per_second(records).withColumn("critical", critical))
    visited = seconds.where((F.col("kind") == PAGE) & F.col("critical"))
    return FeatureTables(
        per_request(per_window(seconds, w), w),
        per_address(per_window(seconds, w, ["remote_addr", "kind", "value", "critical"])),
        blocks_per_window(seconds, w),
        per_window(visited, w, ["remote_addr", "kind"]).select(*PLACE, "window_end", "visits"))


def closed_groups(groups: DataFrame, critical: Column) -> DataFrame:
    """Stored window groups of a closed part of a stream, with the flag ``critical``."""
    return materialize(groups.withColumns({"critical": critical, "span": window_span(F.col("we"))}))


def closed_tables(groups: DataFrame, w: Windowing = DEFAULT_WINDOWING) -> FeatureTables:
    """All roll-up levels above the window groups of ``closed_groups``."""
    requests = per_request(groups, w)
    return FeatureTables(requests, per_address(groups), per_block(requests), critical_visits(requests))


def scored_groups(t: FeatureTables, short_gap_limit: float = 10.0) -> DataFrame:
    """The eight features of every (window_end, address, request) scored in that window.

    Records sharing window, address and request share all features, so scoring
    happens once per group instead of once per record.
    """
    groups = t.requests.where(F.col("in_last_slide")).select(
        *PLACE, "window_end", "request", "critical",
        F.when(F.col("critical"), short_gaps(F.col("visits"), short_gap_limit))
        .otherwise(F.lit(0).cast("long")).alias("critical_pages_less_than_default"),
    )
    addr = t.addresses.select(
        *PLACE,
        F.col("requests").alias("ip"),
        F.col("critical_requests").alias("critical_pages"),
        F.col("user_agents").cast("long").alias("user_agent"),
        F.col("routes").cast("long").alias("flight_query"),
        F.col("sessions").cast("long").alias("critical_cookies"),
    )
    gaps = t.visits.select(*PLACE, min_gap(F.col("visits")).alias("critical_pages_acc_time"))
    blocks = t.blocks.select("we", "block", F.col("requests").alias("ip_block"))
    return (groups.join(addr, PLACE)
            .join(gaps, PLACE, "left")
            .withColumn("block", address_block(F.col("remote_addr")))
            .join(blocks, ["we", "block"])
            .select("window_end", "remote_addr", "request", "ip_block", "ip", "critical_pages",
                    "user_agent", "critical_pages_acc_time", "critical_pages_less_than_default",
                    "flight_query", "critical_cookies"))


FEATURE_COLUMNS = ["ip_block", "ip", "critical_pages", "user_agent", "critical_pages_acc_time",
                   "critical_pages_less_than_default", "flight_query", "critical_cookies"]


def record_features(records: DataFrame, groups: DataFrame,
                    w: Windowing = DEFAULT_WINDOWING) -> DataFrame:
    """Attach group features to each record with an event time (equi-join on the group key)."""
    keyed = records.where(F.col("event_time").isNotNull()).select(
        "line_id", scoring_window_end(F.col("event_time"), w).alias("window_end"),
        "remote_addr", "request")
    return keyed.join(groups, ["window_end", "remote_addr", "request"]).select(
        "line_id", "window_end", "remote_addr", "request", *FEATURE_COLUMNS)


# --- Window groups of a stream ----------------------------------------------------------------


def stream_window_groups(records: DataFrame, w: Windowing = DEFAULT_WINDOWING) -> DataFrame:
    """The stateful part of streaming detection: the groups of ``per_window``, each once its window has closed.

    Two chained watermarked aggregations keep the state bounded: the first counts
    sightings per second, the second slides the window over those counts, so a
    group holds at most ``size`` (second, count) pairs however much one client
    sends, and each agent, route and session has small rows of its own.
    Rules do not enter the state (the critical flag is applied after the
    window closes), so rule changes need no restart.
    """
    per_sec = sightings(records).groupBy(F.window("event_time", "1 second"), *GROUP).agg(F.count(F.lit(1)).alias("n"))
    return (per_sec
            .select(F.window_time("window").alias("second_time"), F.unix_seconds("window.start").alias("sec"), *GROUP, "n")
            .groupBy(F.window("second_time", f"{w.size_seconds} seconds", f"{w.slide_seconds} seconds"), *GROUP)
            .agg(F.sum("n").alias("n"), _visits().alias("visits"))
            .select(F.unix_seconds("window.end").alias("we"), F.col("window.end").alias("window_end"), *GROUP, "n",
                    F.sort_array("visits").alias("visits")))
