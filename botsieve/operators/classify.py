"""Request labels: static filter, flight and behavior type, travel type, known-bad flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.text import any_full_match

NATIONAL, INTERNATIONAL, OTHER = "National", "International", "Other"
QUERY, BOOK = "Query", "Book"
ONE_WAY, ROUND_TRIP, UNKNOWN = "OneWay", "RoundTrip", "Unknown"

FLIGHT_NAMES = {0: NATIONAL, 1: INTERNATIONAL}
BEHAVIOR_NAMES = {0: QUERY, 1: BOOK}
BEHAVIOR_CODES = {QUERY: 0, BOOK: 1}
TRAVEL_CODES = {ONE_WAY: 0, ROUND_TRIP: 1, UNKNOWN: -1}

# Label precedence: international booking, national booking, international
# search, national search.
CLASSIFY_ORDER = [(1, 1), (0, 1), (1, 0), (0, 0)]


def is_static(request: Column, filter_patterns) -> Column:
    return any_full_match(request, filter_patterns)


def classify(request: Column, groups: dict) -> tuple[Column, Column]:
    """(flight_type, behavior_type) names by the first matching pattern group."""
    flight = behavior = None
    for key in CLASSIFY_ORDER:
        patterns = groups.get(key, ())
        if not patterns:
            continue
        cond = any_full_match(request, patterns)
        f_name, b_name = F.lit(FLIGHT_NAMES[key[0]]), F.lit(BEHAVIOR_NAMES[key[1]])
        flight = F.when(cond, f_name) if flight is None else flight.when(cond, f_name)
        behavior = F.when(cond, b_name) if behavior is None else behavior.when(cond, b_name)
    if flight is None:
        return F.lit(OTHER), F.lit(OTHER)
    return flight.otherwise(F.lit(OTHER)), behavior.otherwise(F.lit(OTHER))


def travel_type_from_referrer(referrer: Column) -> Column:
    """OneWay for one date-shaped parameter value, RoundTrip for two, else Unknown."""
    qs = F.when(F.instr(referrer, "?") > 0,
                F.substring(referrer, F.instr(referrer, "?") + 1, F.length(referrer)))
    dates = F.regexp_count(qs, F.lit(r"(?:\A|&)[^&=]*+=[0-9]{4}-[0-9]{2}-[0-9]{2}(?=&|\z)"))
    return F.coalesce(F.get(F.array(F.lit(UNKNOWN), F.lit(ONE_WAY), F.lit(ROUND_TRIP)), dates), F.lit(UNKNOWN))


def travel_code(name: Column) -> Column:
    return (F.when(name == ONE_WAY, F.lit(0)).when(name == ROUND_TRIP, F.lit(1))
            .otherwise(F.lit(-1)))


def behavior_code(name: Column) -> Column:
    return F.when(name == QUERY, F.lit(0)).when(name == BOOK, F.lit(1))


def flag_known_bad(df: DataFrame, bad_addresses: DataFrame, addr_col: str = "remote_addr") -> DataFrame:
    """Add ``high_frq_ip``: the address equals a listed address as exact text.

    The list is a DataFrame of distinct non-NULL addresses. Adaptive execution
    broadcasts it if its bytes allow, and otherwise splits the partition of a
    hot address.
    """
    listed = bad_addresses.select(F.col("bad_addr"), F.lit(True).alias("_listed"))
    return (df.join(listed, df[addr_col] == listed["bad_addr"], "left")
            .withColumn("high_frq_ip", F.coalesce(F.col("_listed"), F.lit(False)))
            .drop("bad_addr", "_listed"))
