"""What large inputs rely on: columns are computed once, by compiled code."""

import re

from pyspark.sql import functions as F

from botsieve.operators.extraction import FORM_BODY, FORM_JSON, Extractor, settled
from botsieve.operators.payload_schema import BOOKING_PAYLOAD, SEARCH_PAYLOAD
from botsieve.operators.records import transport_line
from botsieve.streaming import preprocess_stream
from tests.test_extraction import RULES, lines


def _plan(df, kind="executedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_filters_stay_behind_settled_columns(spark):
    rows = settled(spark.range(9).withColumn("text", F.repeat(F.col("id").cast("string"), 2)), "text").where("text = '33'")
    assert [tuple(r) for r in rows.collect()] == [(3, "33")]
    assert re.search(r"Filter.*text.*\n.*Generate", _plan(rows, "optimizedPlan"))


def test_searches_of_one_format_match_rules_once_per_line(spark):
    rows = lines(spark, [(1, "/s/form", "POST", "", "dep=A", "Query", ""), (2, "/s/fj", "POST", "", "json=%7B%7D", "Query", ""),
                         (3, "/b/form", "POST", "", "order=%7B%7D", "Book", "")])
    for fmt, line_id in ((FORM_BODY, 1), (FORM_JSON, 2)):
        found = Extractor(RULES).searches_in_format(rows, fmt)
        assert [r.line_id for r in found.collect()] == [line_id]
        filters = [line for line in _plan(found, "optimizedPlan").splitlines() if "Filter" in line]
        assert any("format" in f for f in filters)
        assert not any(r"\A(?:" in f for f in filters)  # as patterns of rules begin


def test_common_methods_are_compared_as_they_are(spark):
    rows = lines(spark, [(1, "/s/form", "POST", "", "dep=A", "Query", ""), (2, "/s/form", "post", "", "dep=A", "Query", "")])
    found = Extractor(RULES).searches_in_format(rows, FORM_BODY)
    assert sorted(r.line_id for r in found.collect()) == [1, 2]
    plan = _plan(found, "optimizedPlan")
    assert len(re.findall(r"upper\(request_method", plan)) == len(re.findall(r"ELSE upper\(request_method", plan)) > 0


def test_a_micro_batch_splits_its_lines_once(spark, sf0001, scratch, monkeypatch):
    plans, write = {}, preprocess_stream.write_batch

    def note_plan(df, root, batch_id):
        plans[root.rsplit("/", 1)[1]] = _plan(df, "withCachedData")
        write(df, root, batch_id)

    monkeypatch.setattr(preprocess_stream, "write_batch", note_plan)
    made_up = ["#CS#".join(["", "/a", "GET", "", "", "", "10.0.0.1", "agent", "", "s1", "", "5"]), "cut"]
    batch = spark.createDataFrame(list(enumerate(made_up)), "line_id long, value string")
    out = preprocess_stream.PreprocessOutputs(scratch)
    preprocess_stream.process_batch(spark, batch, 0, sf0001, out)
    for name in ("processed", "rejects"):
        assert "split(value" not in plans[name].split("InMemoryRelation")[0]
        assert "InMemoryRelation" in plans[name]
    assert [r.value for r in spark.read.parquet(out.path("rejects")).collect()] == ["cut"]
    assert [r.line_id for r in spark.read.parquet(out.path("processed")).collect()] == [0]


def test_transport_lines_are_made_outside_whole_stage_code(spark):
    record = spark.range(3).selectExpr("id line_id", *[f"'a' {c}" for c in (
        "request_method", "request", "remote_addr", "http_user_agent", "time_iso8601", "server_addr", "flight_type", "behavior_type",
        "travel_type", "flight_date", "dep_city", "arr_city", "session_id", "user_id", "http_referrer")], "id > 1 high_frq_ip",
        *[f"CAST(NULL AS {f.dataType.simpleString()}) {prefix}{f.name}"
          for prefix, payload in (("query_", SEARCH_PAYLOAD), ("book_", BOOKING_PAYLOAD)) for f in payload.fields])
    lines = record.select(transport_line().alias("line"))
    assert not re.search(r"\*\(\d+\) Project.*concat_ws", _plan(lines))
    assert all(r.line.count("#CS#") == 18 for r in lines.collect())
