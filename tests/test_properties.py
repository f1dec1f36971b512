"""Properties: the transport format round-trips, and main plans stay in the JVM."""

from pyspark.sql import functions as F

from botsieve.operators import records as rec
from botsieve.operators.payload_schema import BOOKING_FIELDS, SEARCH_FIELDS
from botsieve.plans import detect, pipeline, preprocess

TEXT_FIELDS = ["request_method", "request", "remote_addr", "http_user_agent", "server_addr", "flight_type",
               "behavior_type", "travel_type", "flight_date", "dep_city", "arr_city", "session_id", "user_id",
               "http_referrer"]


def test_export_then_import_gives_back_the_fields(spark, sf001, scratch):
    # Records and lines are written and read back, as a pipeline hands them between jobs.
    preprocess.plan(spark, sf001).records().write.parquet(f"{scratch}/records")
    records = spark.read.parquet(f"{scratch}/records")
    rec.export_processed_lines(records).withColumnRenamed("line", "value").write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    back = rec.import_processed_lines(lines)
    assert rec.reject_processed_lines(lines).count() == 0

    def as_text(c):
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("NULL")).otherwise(F.col(c)).alias(c)

    left = records.select("line_id", *[as_text(c) for c in TEXT_FIELDS], "high_frq_ip", "event_time",
                          *[f"query_{n}" for n in SEARCH_FIELDS], *[f"book_{n}" for n in BOOKING_FIELDS])
    right = back.select("line_id", *TEXT_FIELDS, "high_frq_ip", "event_time",
                        *[f"query_{n}" for n in SEARCH_FIELDS], *[f"book_{n}" for n in BOOKING_FIELDS])
    assert left.exceptAll(right).count() == 0
    assert right.exceptAll(left).count() == 0


def test_no_python_in_main_plans(spark, sf0001):
    for df in [preprocess.preprocess_batch(spark, sf0001), detect.detect_crawlers_batch(spark, sf0001),
               detect.window_features(spark, sf0001), pipeline.raw_to_verdicts(spark, sf0001)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
            assert marker not in plan


def test_results_ignore_partitioning(spark, sf0001):
    before = sorted(tuple(r) for r in detect.detect_crawlers_batch(spark, sf0001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in detect.detect_crawlers_batch(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
