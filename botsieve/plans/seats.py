"""How many seats of each flight bookings hold at one time, and how many of them seat hoarders hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.operators.records import NULL_TEXT
from botsieve.plans.pipeline import booking_detection

#: A booking that is not paid gives its seats back after this time.
HOLD_SECONDS = 1_800
HOUR = 3600
FLIGHT = ["origin", "destination", "flight_date"]


def booked_legs(bookings: DataFrame) -> DataFrame:
    """One row per leg of each booking with a city pair and a date, with its seats: one per passenger."""
    city = lambda name: F.upper(F.trim(name))
    legs = bookings.where(F.size("book_psgName") > 0).select(
        F.unix_seconds("event_time").alias("sec"), "remote_addr", F.size("book_psgName").cast("long").alias("seats"),
        F.inline(F.arrays_zip("book_depCity", "book_arrCity", "book_flightDate")))
    named = legs.select("sec", "remote_addr", "seats", city("book_depCity").alias("origin"), city("book_arrCity").alias("destination"),
                        F.col("book_flightDate").alias("flight_date"))
    for part in FLIGHT:
        named = named.where(~F.col(part).isin("", NULL_TEXT))
    return named


def peak_held(changes: DataFrame, columns: list[str]) -> DataFrame:
    """The highest running total of each column, per flight, from rows with a second and by how much the columns change.

    Changes are added up per second, totals run within each hour, and then over the hours. So a
    flight that many bookings name never has all its changes sorted in one task.
    """
    seconds = changes.groupBy(*FLIGHT, "sec").agg(*(F.sum(c).alias(c) for c in columns)).withColumn("hour", F.floor(F.col("sec") / HOUR))
    in_hour = Window.partitionBy(*FLIGHT, "hour").orderBy("sec")
    running = seconds.select(*FLIGHT, "hour", *columns, *(F.sum(c).over(in_hour).alias(f"{c}_so_far") for c in columns))
    hours = running.groupBy(*FLIGHT, "hour").agg(*(F.sum(c).alias(c) for c in columns), *(F.max(f"{c}_so_far").alias(f"{c}_peak") for c in columns))
    before = Window.partitionBy(*FLIGHT).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    peaks = hours.select(*FLIGHT, *((F.coalesce(F.sum(c).over(before), F.lit(0)) + F.col(f"{c}_peak")).alias(c) for c in columns))
    return peaks.groupBy(*FLIGHT).agg(*(F.max(c).alias(c) for c in columns))


def held_seats(legs: DataFrame, hoarders: DataFrame, hold_seconds: int = HOLD_SECONDS) -> DataFrame:
    """Per flight the most seats held at one moment, by anyone and by the addresses of ``hoarders``.

    Seats are free again exactly ``hold_seconds`` after their booking.
    """
    marked = legs.join(hoarders.select("remote_addr", F.lit(True).alias("_hoards")).distinct(), "remote_addr", "left")
    hoarded = F.when(F.col("_hoards"), F.col("seats")).otherwise(0)
    changes = marked.select(*FLIGHT, F.inline(F.array(
        F.struct("sec", F.col("seats").alias("peak_seats"), hoarded.alias("peak_hoarded")),
        F.struct((F.col("sec") + hold_seconds).alias("sec"), (-F.col("seats")).alias("peak_seats"), (-hoarded).alias("peak_hoarded")))))
    return peak_held(changes, ["peak_seats", "peak_hoarded"])


def held_seats_by_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most seats held at one moment per route and flight date, and the most that seat hoarders held."""
    found = booking_detection(spark, tables_dir)
    bookings = found.records.where(F.col("event_time").isNotNull())
    return held_seats(booked_legs(bookings), found.offending_groups().select("remote_addr"))
