"""Window features on small made-up records, checked against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from botsieve.operators import features as feat
from botsieve.plans.detect import Detection
from botsieve.sources.rules import Flow, RuleSnapshot, ScoringRule

T0 = dt.datetime(2026, 3, 16, 0, 0, 0, tzinfo=dt.timezone.utc)
SCHEMA = ("line_id long, event_time timestamp, remote_addr string, request string, "
          "http_user_agent string, session_id string, dep_city string, arr_city string")


def rec(i, sec, addr="10.0.0.1", req="/c", ua="UA", sess="S1", dep="A", arr="B"):
    return (i, T0 + dt.timedelta(seconds=sec), addr, req, ua, sess, dep, arr)


def snapshot(critical=("/c.*",)):
    return RuleSnapshot(critical_patterns=tuple(critical), flows=())


def features_of(spark, rows):
    d = Detection(spark.createDataFrame(rows, SCHEMA), snapshot())
    return {r["line_id"]: r for r in d.record_features().collect()}


def test_min_gap_cases(spark):
    # Critical visits at seconds 1, 3, 8 (window ending at 9 holds all).
    f = features_of(spark, [rec(1, 1), rec(2, 3), rec(3, 8)])
    assert f[3]["critical_pages_acc_time"] == 2
    f = features_of(spark, [rec(1, 1), rec(2, 3)])
    assert f[2]["critical_pages_acc_time"] == 2
    f = features_of(spark, [rec(1, 1)])
    assert f[1]["critical_pages_acc_time"] is None


def test_short_gaps_limits(spark):
    rows = [rec(1, 1), rec(2, 1), rec(3, 3), rec(4, 8)]
    for limit, expected in [(10, 3), (3, 2), (1, 1)]:
        d = Detection(spark.createDataFrame(rows, SCHEMA), snapshot(), short_gap_limit=limit)
        got = {r["line_id"]: r for r in d.record_features().collect()}
        assert got[4]["critical_pages_less_than_default"] == expected


def test_routes_and_sessions(spark):
    rows = [rec(1, 1, dep="A", arr="B"), rec(2, 2, dep="A", arr="B"), rec(3, 2, dep="B", arr="A", sess=None)]
    f = features_of(spark, rows)
    assert f[3]["flight_query"] == 2
    # S1, S1 and a missing session: two distinct values.
    assert f[3]["critical_cookies"] == 2


def test_non_critical_pages(spark):
    rows = [rec(1, 1, req="/other"), rec(2, 2, req="/other")]
    f = features_of(spark, rows)
    assert f[2]["critical_pages"] == 0
    assert f[2]["critical_pages_less_than_default"] == 0
    assert f[2]["critical_pages_acc_time"] is None
    assert f[2]["critical_cookies"] == 0


def test_gap_list(spark):
    visits = [{"sec": 1, "n": 2}, {"sec": 3, "n": 1}, {"sec": 8, "n": 3}]
    df = spark.createDataFrame([(visits,)], "v array<struct<sec:bigint,n:bigint>>")
    row = df.select(feat.gap_list(F.col("v")).alias("g"), feat.min_gap(F.col("v")).alias("m"),
                    feat.min_gap_legacy(F.col("v")).alias("l")).first()
    assert row["g"] == [0, 2, 5, 0, 0]
    assert row["m"] == 0 and row["l"] == 0


def test_address_block(spark):
    df = spark.createDataFrame([("10.4.7.9",), ("fd01:a::3",), ("NULL",), ("",), (None,), ("a.b",)], "a string")
    assert [r[0] for r in df.select(feat.address_block(F.col("a"))).collect()] == \
        ["10.4", "fd01:a::3", "NULL", "", None, "a.b"]


def brute_force(rows, size=9, slide=3):
    """Features of each record by direct enumeration of windows."""
    out = {}
    for r in rows:
        t = int(r[1].timestamp())
        we = (t // slide) * slide + slide
        inwin = [x for x in rows if we - size <= int(x[1].timestamp()) < we]
        mine = [x for x in inwin if x[2] == r[2]]
        crit = sorted(int(x[1].timestamp()) for x in mine if x[3].startswith("/c"))
        gaps = [b - a for a, b in zip(crit, crit[1:])]
        out[r[0]] = {
            "ip": len(mine),
            "user_agent": len({"NULL" if x[4] is None else x[4] for x in mine}),
            "critical_pages": len(crit),
            "critical_pages_acc_time": min(gaps) if gaps else None,
            "flight_query": len({("NULL" if x[6] is None else x[6], "NULL" if x[7] is None else x[7])
                                 for x in mine}),
            "critical_cookies": len({"NULL" if x[5] is None else x[5] for x in mine if x[3].startswith("/c")}),
        }
    return out


def test_rollup_equals_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        rows.append(rec(i, rnd.randint(0, 40), addr=rnd.choice(["1.1.1.1", "1.1.2.2", "fd::1", "NULL"]),
                        req=rnd.choice(["/c1", "/c2", "/x"]), ua=rnd.choice(["U1", "u1", "U1 ", None, ""]),
                        sess=rnd.choice(["S1", "S2", "S3", "", None]),
                        dep=rnd.choice(["A", "B", None]), arr=rnd.choice(["A", "B"])))
    rows += [(1000 + k,) + rows[k][1:] for k in range(20)]  # repeated records
    got = features_of(spark, rows)
    want = brute_force(rows)
    for line_id, w in want.items():
        for k, v in w.items():
            assert got[line_id][k] == v, (line_id, k)


def test_a_new_session_for_every_request_makes_no_large_row(spark):
    requests = spark.range(300_000, numPartitions=8).select(
        F.col("id").alias("line_id"), F.timestamp_seconds(F.lit(int(T0.timestamp())) + F.col("id") % 3).alias("event_time"),
        F.lit("10.0.0.1").alias("remote_addr"), F.when(F.col("id") % 2 == 0, "/c").otherwise("/x").alias("request"),
        F.lit("UA").alias("http_user_agent"), F.concat(F.lit("session-"), "id").alias("session_id"),
        F.lit("A").alias("dep_city"), F.lit("B").alias("arr_city"))
    d = Detection(requests, snapshot())
    first = d.tables.addresses.orderBy("window_end").first()
    assert (first["requests"], first["sessions"], first["user_agents"], first["routes"]) == (300_000, 150_000, 1, 1)
    assert "collect_set" not in feat.per_window(feat.per_second(requests))._jdf.queryExecution().toString()


def test_a_second_travels_once_and_not_once_for_each_window(spark):
    seconds = range(50, 70)  # over the end of a minute
    tables = Detection(spark.createDataFrame([rec(i, i) for i in seconds], SCHEMA), snapshot()).tables
    for level in (tables.requests, tables.addresses, tables.visits):
        assert level._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    start = int(T0.timestamp())
    counted = {r["we"] - start: r["requests"] for r in tables.addresses.collect()}
    assert counted == {end: sum(end - 9 <= s < end for s in seconds) for end in range(51, 79, 3)}


def test_requests_of_one_second_are_counted_together_before_they_are_expanded(spark):
    pages = [rec(i, 1, req=f"/c{i}", sess=f"S{i % 2}") for i in range(50)]
    tables = Detection(spark.createDataFrame(pages, SCHEMA), snapshot()).tables
    for level in (tables.addresses, tables.blocks, tables.visits):
        plan = level._jdf.queryExecution().optimizedPlan().toString()
        assert "request#" not in plan.split("Relation")[0]
    row = tables.addresses.first()
    assert (row["requests"], row["critical_requests"], row["sessions"]) == (50, 50, 2)
    assert [v.asDict() for v in tables.visits.first()["visits"]] == [{"sec": int(T0.timestamp()) + 1, "n": 50}]
