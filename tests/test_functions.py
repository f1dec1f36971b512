from pyspark.sql import functions as F

from botsieve.functions import params, paths, text
from botsieve.operators.classify import travel_type_from_referrer


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_url_decode(spark):
    assert one(spark, text.url_decode(F.col("s")), "a+b%E4%B8%AD") == "a b中"
    assert one(spark, text.url_decode(F.col("s")), "%zz") is None
    assert one(spark, text.url_decode(F.col("s")), "%E4%B8") is None  # truncated UTF-8 sequence
    assert one(spark, text.url_decode(F.col("s")), "abc%") is None
    assert one(spark, text.url_decode(F.col("s")), None) is None


def test_unicode_unescape(spark):
    f = text.unicode_unescape(F.col("s"))
    assert one(spark, f, "%u4E2D%u56FD") == "中国"
    assert one(spark, f, "%uD83D%uDE00!") == "\U0001F600!"
    assert one(spark, f, "%uD83Dx") is None  # unpaired surrogate
    assert one(spark, f, "a%41+%zz") == "aA+%zz"
    assert one(spark, f, "") == ""


def test_md5_upper(spark):
    assert one(spark, text.md5_upper(F.col("s")), "abc") == "900150983CD24FB0D6963F7D28E17F72"
    assert one(spark, text.md5_upper(F.col("s")), "") == "D41D8CD98F00B204E9800998ECF8427E"
    assert one(spark, text.md5_upper(F.col("s")), None) is None


def test_strip_whitespace(spark):
    assert one(spark, text.strip_whitespace(F.col("s")), " a\tb\nc\r\x0b\x0cd\x00e ") == "abcde "


def test_parse_event_time(spark):
    f = text.utc_text(text.parse_event_time(F.col("s")))
    assert one(spark, f, "2026-03-16T08:00:01+08:00") == "2026-03-16 00:00:01"
    assert one(spark, f, "2026-03-16T00:00:01Z") == "2026-03-16 00:00:01"
    assert one(spark, f, "2026-03-16T00:00:01.987-01:00") == "2026-03-16 01:00:01"
    for bad in ["2026-03-16 00:00:01+00:00", "2026-03-16T00:00:01", "16/Mar/2026:08:00:01 +0800", "",
                "2026-13-16T00:00:01+00:00"]:
        assert one(spark, f, bad) is None


def test_full_match_is_whole_text(spark):
    cond = text.any_full_match(F.col("s"), [".*\\.js", None, ".*\\.js"])
    assert one(spark, cond, "/a.js") is True
    assert one(spark, cond, "/a.json") is False
    assert one(spark, cond, "/a.js?v=2") is False


def test_cookie_map(spark):
    m = one(spark, params.cookie_map(F.col("s")),
            "a=1; JSESSIONID=S1; JSESSIONID=S2;x=%zz; y=; =5; p=a=b; c=%u4E2D;  sp = v ")
    assert m == {"a": "1", "JSESSIONID": "S2", "p": "a=b", "c": "中", "sp": " v "}
    assert one(spark, params.cookie_map(F.col("s")), "-") == {}
    assert one(spark, params.cookie_map(F.col("s")), None) == {}


def test_json_paths(spark):
    wanted = ["$.user", "$.p[*].given", "$.p[*].family", "$.contact.tel"]
    doc = paths.parse_json_object(F.col("s"), paths.json_schema(wanted))
    row = spark.createDataFrame(
        [('{"user":7,"p":[{"given":"B","family":"A"},{"given":"C"}],"contact":{"tel":"138"}}',)], "s string"
    ).select(*[paths.json_path_value(doc, p).cast("string" if "*" not in p else "array<string>").alias(p)
               for p in wanted]).first()
    assert row["$.user"] == "7"
    assert row["$.p[*].given"] == ["B", "C"]
    assert row["$.p[*].family"] == ["A", None]
    assert row["$.contact.tel"] == "138"
    assert one(spark, doc, '{"user":') is None
    assert one(spark, doc, "[1,2]") is None


def test_xml_paths_never_throw(spark):
    wanted = ["/page/P/NAME", "/page/WHO"]
    schema = paths.xml_schema(wanted)
    docs = ["<x/><page><P><NAME>A</NAME></P><P><NAME></NAME></P><WHO>w|1</WHO></page>trailing",
            "<page><a></page>", "no xml", "<page>&nbsp;</page>", None]
    df = spark.createDataFrame([(d,) for d in docs], "s string")
    parsed = paths.parse_xml_document(paths.xml_document(F.col("s")), schema)
    rows = df.select(parsed.isNotNull().alias("ok"), paths.xml_texts(parsed, "/page/P/NAME").alias("n")).collect()
    assert [r["ok"] for r in rows] == [True, False, False, False, False]
    assert rows[0]["n"] == ["A", ""]


def test_unsupported_paths_are_rejected():
    import pytest
    with pytest.raises(paths.UnsupportedPath):
        paths.json_steps("$..name")
    with pytest.raises(paths.UnsupportedPath):
        paths.xml_steps("//P/NAME")


def test_combined_patterns_keep_semantics(spark):
    assert text.combined_full_match_pattern(["(a)\\1"]) is None
    cond = text.any_full_match(F.col("s"), ["(?i)abc", "def", "(x)\\1"])
    values = ["ABC", "def", "DEF", "xx", "abcdef", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(cond).collect()] == [True, True, False, True, False, False]
    combined = text.any_full_match(F.col("s"), ["(?i)abc", "def"])
    assert [r[0] for r in df.select(combined).collect()] == [True, True, False, False, False, False]


def test_strict_escapes_anchors_and_clock_changes(spark):
    from botsieve.functions.text import url_decode, utc_text
    from botsieve.operators.classify import travel_type_from_referrer
    given = ["%+1", "%EF%BF%BD%FF", "%EF%BF%BD", "a+b%20c", "50%"]
    found = spark.createDataFrame([(v,) for v in given], "v string").select(url_decode(F.col("v")).alias("d")).collect()
    assert [r["d"] for r in found] == [None, None, "\ufffd", "a b c", None]
    dated = spark.createDataFrame([("/a?d=2026-03-16\n",)], "v string").select(travel_type_from_referrer(F.col("v")).alias("t"))
    assert dated.head()["t"] == "Unknown"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        when = spark.range(1).select(utc_text(F.timestamp_seconds(F.lit(1793514600))).alias("t")).head()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert when == "2026-11-01 06:30:00"


def test_json_objects_are_told_apart_from_other_text(spark):
    doc = paths.parse_json_object(F.col("s"), paths.json_schema(["$.user", "$.p[*].id", "$.contact.tel"]))
    row = one(spark, doc, '{"user":"u","contact":"none","p":3}')
    assert (row["user"], row["p"], row["contact"]) == ("u", None, None)
    for bad in ['{"user":"u"} junk', "{'user':'u'}", '{"user":NaN}', "null", "", '{"user":"u"}{"user":"v"}', None]:
        assert one(spark, doc, bad) is None, bad


def test_patterns_may_name_the_same_group(spark):
    match = text.any_full_match(F.col("s"), ["/a/(?<id>[0-9]+)", "/b/(?<id>[0-9]+)"])
    assert [one(spark, match, s) for s in ("/a/1", "/b/2", "/c/3")] == [True, True, False]


def test_json_numbers_stay_as_spelled(spark):
    texts = ['{"a": 1.50, "b": "x 1.0, 2", "c": {"d": 1e3, "e": [-0.0, 1.10, "7.0"]}, "f": true, "g": null}',
             '{"a": 01}', '{1: 2}', '{"a": 1.}', '{"a": 5}}', "{}", None, '{"a": "' + '\\"' * 60_000 + '", "b": 2.0}']
    members = paths.json_members(paths.mark_numbers(F.col("s")))
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, s string")
    found = {r[0]: r[1] for r in frame.select("k", F.transform_values(members, lambda k, v: paths.unmark_numbers(v))).collect()}
    assert found[0] == {"a": "1.50", "b": "x 1.0, 2", "c": '{"d":1e3,"e":[-0.0,1.10,"7.0"]}', "f": "true", "g": None}
    assert [found[k] for k in range(1, 7)] == [None, None, None, None, {}, None]
    assert found[7]["b"] == "2.0" and len(found[7]["a"]) == 60_000


def test_travel_type_counts_dates_without_taking_parameters_apart(spark):
    cases = {"/s?d=2026-03-01": "OneWay", "/s?d=2026-03-01&r=2026-03-09": "RoundTrip", "/s?a=b=2026-03-01&2026-03-02": "Unknown",
             "/s?d=2026-03-01&r=2026-03-09&x=2026-03-10": "Unknown", "/s?d=2026-03-01x&=2026-03-02": "OneWay", "/s": "Unknown"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "r string")
    travel = df.select("r", travel_type_from_referrer(F.col("r")).alias("t"))
    assert {x["r"]: x["t"] for x in travel.collect()} == cases | {None: "Unknown"}
    assert "lambda" not in travel._jdf.queryExecution().analyzed().toString()
