"""Traffic per server and arrival batch, on lines made up for the tests."""

import json

from pyspark.sql import functions as F

from botsieve.functions.params import keep_last_per_key
from botsieve.operators import monitoring as mon
from botsieve.operators import parse

NINE, TEN = "2026-03-16T09:00:00+08:00", "2026-03-16T10:00:00+08:00"


def line(server, time, connections):
    return "#CS#".join(["", "/a", "GET", "", "", "", "10.0.0.1", "agent", time, server, "", connections])


def split_lines(spark, values):
    rows = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    return parse.split_access_lines(rows.withColumn("batch_end", F.timestamp_seconds(F.lit(3))))


def test_one_pass_counts_requests_connections_and_all_lines(spark):
    values = [line("s1", TEN, "5"), line("s1", TEN, "7"), line("s1", NINE, "900"), line("s1", "", "2147483647"),
              line("s2", "", "-3"), line("s2", "not a time", "-9"), line("s3", NINE, "x"), "cut", None]
    found = {r["server_addr"]: (r["requests"], r["active_connections"], r["source_count"])
             for r in mon.batch_traffic(split_lines(spark, values)).collect()}
    assert found == {"s1": (4, 7, 9), "s2": (2, -3, 9)}
    assert mon.batch_traffic(split_lines(spark, [""])).count() == 0


def test_snapshot_names_every_server(spark):
    metrics = mon.batch_traffic(split_lines(spark, [line("s1", TEN, "5"), line("s2", TEN, "6")]))
    snapshot = json.loads(mon.snapshot_json(metrics).head()["snapshot"])
    assert snapshot == {"activeNumMap": {"s1": 5, "s2": 6}, "serversCountMap": {"s1": 1, "s2": 1}}


def test_last_entry_of_a_key_stays_in_place(spark):
    entries = spark.createDataFrame([([("b", "1"), ("a", "2"), ("b", None), ("c", "4"), ("a", "5")],), ([],), (None,)],
                                    "e array<struct<k: string, v: string>>")
    found = [r[0] and [tuple(x) for x in r[0]] for r in entries.select(keep_last_per_key(F.col("e"))).collect()]
    assert found == [[("b", None), ("c", "4"), ("a", "5")], [], None]
