"""Whom each possible limit of a crawler flow would block, to choose limits before they are in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators import scoring
from botsieve.operators.records import NULL_TEXT
from botsieve.plans import detect
from botsieve.sources import rules as rules_mod

HIGHEST_LIMIT = 100


def peak_scores(scored: DataFrame) -> DataFrame:
    """The highest score of each address in each flow, over all its scored groups."""
    return (scored.select("remote_addr", F.explode("verdicts").alias("v"))
            .groupBy("remote_addr", "v.flow_id").agg(F.round(F.max("v.flow_score"), 4).alias("peak")))


def blocked_by_limit(peaks: DataFrame, senders: DataFrame) -> DataFrame:
    """addresses, signed_in and requests for each flow and limit that blocks anyone.

    An address is blocked by every whole limit below its peak. Addresses are first added up by the
    number of such limits, so what is repeated for each limit is one small row for each flow and number.
    """
    limits = F.least(F.ceil("peak"), F.lit(HIGHEST_LIMIT + 1)).cast("int")
    grouped = (peaks.where(F.col("peak") > 0).join(senders, "remote_addr")
               .groupBy("flow_id", limits.alias("limits"))
               .agg(F.count("*").alias("addresses"), F.count_if("signed_in").alias("signed_in"), F.sum("requests").alias("requests")))
    return (grouped.select("*", F.explode(F.sequence(F.lit(0), F.col("limits") - 1)).alias("score_limit"))
            .groupBy("flow_id", "score_limit").agg(*(F.sum(c).alias(c) for c in ("addresses", "signed_in", "requests"))))


def flow_limit_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every crawler flow, drafts without a limit included, and every limit from 0 to 100: whom it would block.

    ``signed_in`` counts the blocked addresses that named a user, who are likely customers.
    """
    flows = scoring.scorable(rules_mod.load_draft_flows(spark, tables_dir))
    rules = rules_mod.RuleSnapshot(critical_patterns=rules_mod.load_critical_patterns(spark, tables_dir), flows=tuple(flows))
    found = detect.Detection(detect.imported_records(spark, tables_dir), rules)
    senders = found.records.where(F.col("event_time").isNotNull()).groupBy("remote_addr").agg(
        F.count("*").alias("requests"), F.bool_or(~F.col("user_id").isin("", NULL_TEXT)).alias("signed_in"))
    blocked = blocked_by_limit(peak_scores(found.scored_groups()), senders)
    every = spark.createDataFrame([(f.flow_id,) for f in flows], "flow_id string").select(
        "flow_id", F.explode(F.sequence(F.lit(0), F.lit(HIGHEST_LIMIT))).alias("score_limit"))
    return every.join(blocked, ["flow_id", "score_limit"], "left").na.fill(0, ["addresses", "signed_in", "requests"])
