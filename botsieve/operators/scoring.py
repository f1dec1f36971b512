"""Scoring of window features against weighted rule flows.

A flow is a named set of rules with a score limit. Each rule compares one
feature with a threshold; a hit earns the rule's weight. The flow score is

    n = rules in the flow, enabled or not (enabled means status 0)
    S = earned weight over all rules, E = over enabled rules
    M = largest earned weight among enabled rules, or 0
    score = S / (10 n) * (min(60, 10 M) + 40 E / S), and 0 when S = 0

Flows come from small, size-checked rule tables, so each flow is compiled into
literal column expressions: the features of a row are compared with constant
thresholds inside generated code, with no join against the rule table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.sources.rules import Flow, ScoringRule

# Feature names used by scoring rules, mapped to feature columns.
FEATURE_BY_NAME = {
    "ipBlock": "ip_block",
    "ip": "ip",
    "criticalPages": "critical_pages",
    "userAgent": "user_agent",
    "criticalPagesAccTime": "critical_pages_acc_time",
    "criticalPagesLessThanDefault": "critical_pages_less_than_default",
    "flightQuery": "flight_query",
    "criticalCookies": "critical_cookies",
    # Alias of criticalPagesLessThanDefault that compares with arg1.
    "accessPageIntervalLessThanDefault": "critical_pages_less_than_default",
}
ALIAS_USING_ARG1 = "accessPageIntervalLessThanDefault"


def rule_value(rule: ScoringRule) -> Column:
    """The feature a rule reads, as a double; unknown feature names read 0."""
    name = FEATURE_BY_NAME.get(rule.feature)
    if name is None:
        return F.lit(0.0)
    return F.col(name).cast("double")


def rule_threshold(rule: ScoringRule) -> float | None:
    return rule.arg1 if rule.feature == ALIAS_USING_ARG1 else rule.arg0


def rule_hit(rule: ScoringRule) -> Column:
    """value > threshold, strictly; a NULL value or threshold never hits."""
    threshold = rule_threshold(rule)
    if threshold is None:
        return F.lit(False)
    return F.coalesce(rule_value(rule) > F.lit(float(threshold)), F.lit(False))


def rule_earned(rule: ScoringRule) -> Column:
    weight = int(rule.weight) if rule.weight is not None else 0
    return F.when(rule_hit(rule), F.lit(weight)).otherwise(F.lit(0))


def _sum(cols: list[Column]) -> Column:
    total = F.lit(0)
    for c in cols:
        total = total + c
    return total


def flow_score(flow: Flow) -> Column:
    """The flow score of the current row; 0 when no rule earns anything."""
    n = len(flow.rules)
    earned = [rule_earned(r) for r in flow.rules]
    enabled = [e for r, e in zip(flow.rules, earned) if r.status == 0]
    s = _sum(earned).cast("double")
    e = _sum(enabled).cast("double")
    m = F.greatest(F.lit(0), *enabled) if enabled else F.lit(0)
    score = s / F.lit(10.0 * n) * (F.least(F.lit(60.0), F.lit(10.0) * m) + F.lit(40.0) * e / s)
    return F.when(s == 0, F.lit(0.0)).otherwise(score)


def hit_rules(flow: Flow) -> Column:
    """Ids of the rules that hit, enabled or not, ordered by numeric id."""
    ordered = sorted(flow.rules, key=lambda r: int(r.rule_id))
    if not ordered:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(rule_hit(r), F.lit(r.rule_id)) for r in ordered]))


def scorable(flows: tuple[Flow, ...]) -> list[Flow]:
    """Flows with at least one rule; a flow without rules has no score."""
    return [f for f in flows if f.rules]


def verdicts(flows: tuple[Flow, ...], hit_time: Column) -> Column:
    """array<struct> with one verdict per scorable flow, in flow id order."""
    items = []
    for f in scorable(flows):
        score = flow_score(f)
        limit = F.lit(f.flow_limit).cast("double")
        items.append(F.struct(
            F.lit(f.flow_id).alias("flow_id"),
            score.alias("flow_score"),
            limit.alias("flow_limit"),
            F.coalesce(score > limit, F.lit(False)).alias("is_up_limited"),
            F.lit(f.flow_id).alias("strategy_code"),
            hit_rules(f).alias("hit_rules"),
            hit_time.alias("hit_time"),
        ))
    if not items:
        return F.array().cast(
            "array<struct<flow_id:string,flow_score:double,flow_limit:double,is_up_limited:boolean,"
            "strategy_code:string,hit_rules:array<string>,hit_time:timestamp>>")
    return F.array(*items)


def rule_hit_rows(flows: tuple[Flow, ...]) -> Column:
    """array<struct> with one entry per (flow, rule): value, hit, earned."""
    items = []
    for f in scorable(flows):
        for r in f.rules:
            items.append(F.struct(
                F.lit(f.flow_id).alias("flow_id"),
                F.lit(r.rule_id).alias("rule_id"),
                rule_value(r).alias("value"),
                rule_hit(r).alias("hit"),
                rule_earned(r).alias("earned"),
            ))
    if not items:
        return F.array().cast(
            "array<struct<flow_id:string,rule_id:string,value:double,hit:boolean,earned:int>>")
    return F.array(*items)


def with_verdicts(groups: DataFrame, flows: tuple[Flow, ...]) -> DataFrame:
    """Add ``verdicts`` and the best over-limit verdict to scored groups.

    ``offending_score`` is the greatest score among over-limit verdicts and
    ``best`` that verdict (ties go to the smaller flow id); both are NULL when
    no flow is over its limit. The verdicts come from a generator, because a filter on a
    column is moved below it, and would score each group again.
    """
    over = F.filter(F.col("verdicts"), lambda v: v["is_up_limited"])
    best = F.get(F.array_sort(over, lambda a, b: (
        F.when(a["flow_score"] > b["flow_score"], -1)
        .when(a["flow_score"] < b["flow_score"], 1)
        .when(a["flow_id"] < b["flow_id"], -1)
        .when(a["flow_id"] > b["flow_id"], 1)
        .otherwise(0))), 0)
    return (groups.select("*", F.inline(F.array(F.struct(verdicts(flows, F.col("window_end")).alias("verdicts")))))
            .withColumn("best", best)
            .withColumn("offending_score", F.col("best")["flow_score"]))


def offender_per_address(offending: DataFrame) -> DataFrame:
    """One row per (window_end, address): greatest score, then greatest request.

    A struct max is an ordinary aggregate with map-side partial aggregation,
    so a hot address is reduced before the shuffle.
    """
    return (offending.groupBy("window_end", "remote_addr")
            .agg(F.max(F.struct("offending_score", "request", "best")).alias("chosen"))
            .select("window_end", "remote_addr",
                    F.col("chosen.request").alias("request"),
                    F.col("chosen.offending_score").alias("offending_score"),
                    F.col("chosen.best").alias("best")))
