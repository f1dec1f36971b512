import pytest
from pyspark.sql import functions as F

from botsieve.operators import scoring
from botsieve.sources.rules import Flow, ScoringRule


def flow_of(earned, statuses, limit=31.0):
    # One rule per earned weight, on its own made-up feature column; value 1 beats threshold 0.
    rules = tuple(ScoringRule(str(i + 1), "ip", s, 0.0 if e else 5.0, 0.0, e or 1)
                  for i, (e, s) in enumerate(zip(earned, statuses)))
    return Flow("F", limit, rules)


@pytest.mark.parametrize("earned,statuses,score", [
    ([10] * 8, [0] * 8, 100.0),
    ([5, 0, 0, 0], [0] * 4, 11.25),
    ([8, 4], [0, 0], 60.0),
    ([8, 4], [1, 0], 32.0),
    ([8, 4], [1, 1], 0.0),
    ([6], [0], 60.0),
    ([0, 0], [0, 0], 0.0),
])
def test_flow_score(spark, earned, statuses, score):
    f = flow_of(earned, statuses)
    got = spark.createDataFrame([(1,)], "ip long").select(scoring.flow_score(f).alias("s")).first()["s"]
    assert got == pytest.approx(score)


def test_equal_value_does_not_hit_and_null_never_hits(spark):
    rule = ScoringRule("1", "criticalPagesAccTime", 0, 2.0, 0.0, 5)
    df = spark.createDataFrame([(2,), (None,), (3,)], "critical_pages_acc_time long")
    assert [r[0] for r in df.select(scoring.rule_hit(rule)).collect()] == [False, False, True]


def test_unknown_feature_reads_zero_and_alias_uses_arg1(spark):
    unknown = ScoringRule("1", "deviceFingerprint", 0, -1.0, 0.0, 5)
    alias = ScoringRule("2", "accessPageIntervalLessThanDefault", 0, 99.0, 3.0, 6)
    df = spark.createDataFrame([(4,)], "critical_pages_less_than_default long")
    row = df.select(scoring.rule_hit(unknown).alias("u"), scoring.rule_hit(alias).alias("a")).first()
    assert row["u"] is True and row["a"] is True


def test_hit_rules_order_and_best_flow(spark):
    rules = tuple(ScoringRule(i, "ip", 0, 0.0, 0.0, 10) for i in ["10", "2", "9"])
    flows = (Flow("FB", 5.0, rules), Flow("FA", 5.0, rules), Flow("FC", 500.0, rules))
    df = spark.createDataFrame([(1, "1.1.1.1", "/a")], "ip long, remote_addr string, request string") \
        .withColumn("window_end", F.current_timestamp())
    row = scoring.with_verdicts(df, flows).first()
    assert [v["hit_rules"] for v in row["verdicts"]][0] == ["2", "9", "10"]
    assert row["best"]["flow_id"] == "FA"  # equal scores: smaller flow id
    assert [v["is_up_limited"] for v in row["verdicts"]] == [True, True, False]
