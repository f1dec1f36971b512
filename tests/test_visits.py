"""Visits and their funnel against a plain walk through each client's records."""

import datetime as dt
import os
from collections import Counter

from botsieve.plans import pipeline, preprocess, visits

START = dt.datetime(2026, 3, 16, 1, 0, tzinfo=dt.timezone.utc)
SCHEMA = "remote_addr string, session_id string, event_time timestamp, behavior_type string"


def walked(records, crawlers, gap=1800):
    """Counts per (hour, crawler), following each client record by record."""
    clients = {}
    for r in records:
        if r["event_time"] is not None:
            clients.setdefault((r["remote_addr"], r["session_id"]), []).append((r["event_time"].timestamp(), r["behavior_type"]))
    counts = {}
    for (address, _), seen in clients.items():
        found = []
        for at, behavior in sorted(seen):
            if not found or at - found[-1][-1][0] >= gap:
                found.append([])
            found[-1].append((at, behavior))
        for visit in found:
            searches, bookings = ([at for at, b in visit if b == kind] for kind in ("Query", "Book"))
            key = visit[0][0] // 3600 * 3600, address in crawlers
            after = bool(searches and bookings and max(bookings) >= min(searches))
            counts.setdefault(key, Counter()).update(
                {"visits": 1, "searched": bool(searches), "booked": bool(bookings), "booked_after_search": after})
    return {k: tuple(c[n] for n in ("visits", "searched", "booked", "booked_after_search")) for k, c in counts.items()}


def rows(frame):
    return {(r["hour"].replace(tzinfo=dt.timezone.utc).timestamp(), r["crawler"]): tuple(r)[2:] for r in frame.collect()}


def test_a_visit_ends_after_the_gap(spark):
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    frame = spark.createDataFrame([
        ("a", "s", at(0), "Query"), ("a", "s", at(1799), "Book"), ("a", "s", at(1799), "Book"), ("a", "s", at(3599), "Other"),
        ("a", None, at(10), "Book"), ("a", None, at(20), "Query"), ("b", None, at(0), "Book"), ("b", None, None, "Query")], SCHEMA)
    found = visits.client_visits(frame)
    assert sorted((r["remote_addr"], r["session_id"] or "", int((r["started"].replace(tzinfo=dt.timezone.utc) - START).total_seconds()))
                  for r in found.collect()) == [("a", "", 10), ("a", "s", 0), ("a", "s", 3599), ("b", "", 0)]
    crawlers = spark.createDataFrame([("b",), ("b",)], "remote_addr string")
    assert rows(visits.funnel(found, crawlers)) == {(START.timestamp(), False): (3, 2, 2, 1), (START.timestamp(), True): (1, 0, 1, 0)}
    assert visits.funnel(visits.client_visits(frame.filter("false")), crawlers).count() == 0


def test_funnel_equals_a_walk_through_all_records(spark, data_root):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(data_root, scale)
        crawlers = {r["remote_addr"] for r in pipeline.raw_to_verdicts(spark, folder).collect()}
        records = preprocess.preprocess_batch(spark, folder).select("remote_addr", "session_id", "event_time", "behavior_type").collect()
        found = rows(visits.visit_funnel(spark, folder))
        assert found and found == walked(({**r.asDict(), "event_time": r["event_time"] and r["event_time"].replace(tzinfo=dt.timezone.utc)}
                                          for r in records), crawlers)
