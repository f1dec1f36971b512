from pyspark.sql import functions as F

from botsieve.operators import records as rec

LINE = ["NULL", "GET", "/flight/search", "10.0.0.1", "agent", "2026-03-16T08:00:01+08:00", "s1", "false", "National",
        "Query", "OneWay", "2026-04-01", "PEK", "SHA", "S1", "U1", '{"depCity":"PEK"}', "NULL", "-"]


def imported(spark, fields):
    return rec.import_processed_lines(spark.createDataFrame([(1, "#CS#".join(fields))], "line_id long, value string"))


def test_separator_in_values_does_not_break_the_line(spark):
    # Made-up values of a client that tries to make its lines unreadable.
    record = imported(spark, LINE).withColumns({
        "session_id": F.lit("#CS#x#CS#CS#"), "user_id": F.lit("u#CS"), "query_depCity": F.lit("a#CS#CS#b")})
    line = rec.export_processed_lines(record)
    again = rec.import_processed_lines(line.withColumnRenamed("line", "value")).first()
    assert again["session_id"] == "%23CS#x%23CS%23CS#"
    assert again["user_id"] == "u%23CS"
    assert again["query_depCity"] == "a#CS#CS#b"
    assert again["http_referrer"] == "-"


def test_payload_member_of_another_type_is_null(spark):
    row = imported(spark, [*LINE[:16], '{"depCity":"A","travelType":"1"}', *LINE[17:]]).first()
    assert (row["query_depCity"], row["query_travelType"]) == ("A", None)
