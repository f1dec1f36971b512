"""Rule tables: read, validate and snapshot the small tables that drive jobs.

Patterns, paths, thresholds and weights live in tables so operators can
change them while jobs run. Pattern-like rules are written by people, so their
number does not grow with traffic; they are collected once per run or
micro-batch and compiled into literal Spark expressions, which lets Catalyst
fold them and compile each regular expression once. The list of
known-bad addresses can grow with traffic, so it is never collected: it stays
a DataFrame and is joined.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.sources.tables import read_table


@dataclass(frozen=True)
class ScoringRule:
    rule_id: str
    feature: str
    status: int
    arg0: float | None
    arg1: float | None
    weight: int


@dataclass(frozen=True)
class Flow:
    flow_id: str
    flow_limit: float | None
    rules: tuple[ScoringRule, ...]


@dataclass(frozen=True)
class ExtractionRule:
    """One row of the extraction-rule table, with column names as in the table."""

    values: dict

    def __getattr__(self, name):
        try:
            return self.values[name]
        except KeyError as exc:
            raise AttributeError(name) from exc


@dataclass(frozen=True)
class RuleSnapshot:
    """Everything a micro-batch needs from the rule tables, frozen at one moment."""

    filter_patterns: tuple[str, ...] = ()
    classify_patterns: dict = field(default_factory=dict)
    extraction_rules: tuple[ExtractionRule, ...] = ()
    critical_patterns: tuple[str, ...] = ()
    flows: tuple[Flow, ...] = ()

    @property
    def version(self) -> str:
        """A digest of the snapshot's content, recorded on every verdict."""
        payload = json.dumps({
            "filter": list(self.filter_patterns),
            "classify": {f"{k[0]}/{k[1]}": list(v) for k, v in sorted(self.classify_patterns.items())},
            "extract": [sorted((k, str(v)) for k, v in r.values.items()) for r in self.extraction_rules],
            "critical": list(self.critical_patterns),
            "flows": [[f.flow_id, f.flow_limit, [list(r.__dict__.values()) for r in f.rules]] for f in self.flows],
        }, sort_keys=True, default=str)
        return hashlib.sha256(payload.encode()).hexdigest()[:16]


# --- DataFrame views of the rule tables --------------------------------------------------


def flows_with_limits(process_info: DataFrame, strategies: DataFrame, mode: int = 0) -> DataFrame:
    """Flows of one mode (0 crawlers, 1 seat hoarding) with their score limits."""
    limit_col = "crawler_blacklist_thresholds" if mode == 0 else "occ_blacklist_thresholds"
    p = process_info.where(F.col("status") == mode).select(
        F.col("id").alias("flow_id"), "process_name")
    s = strategies.select(F.col("id").alias("flow_id"), F.col(limit_col).cast("double").alias("flow_limit"))
    return p.join(s, "flow_id").select(
        "flow_id", "process_name", "flow_limit", F.col("flow_id").alias("strategy_code"))


def flow_rule_lists(process_info: DataFrame, strategies: DataFrame, scoring_rules: DataFrame,
                    rule_names: DataFrame, mode: int = 0) -> DataFrame:
    """Each flow with its scoring rules nested and sorted by rule id."""
    flows = flows_with_limits(process_info, strategies, mode)
    rules = (
        scoring_rules.where(F.col("crawler_type") == mode)
        .join(rule_names, "rule_name")
        .select(
            F.col("process_id").alias("flow_id"),
            F.struct(
                F.col("id").alias("sort_id"),
                F.col("id").cast("string").alias("rule_id"),
                F.col("rule_real_name").alias("feature"),
                F.col("status").cast("int").alias("status"),
                F.col("arg0").cast("double").alias("arg0"),
                F.col("arg1").cast("double").alias("arg1"),
                F.col("score").cast("int").alias("weight"),
            ).alias("rule"),
        )
        .groupBy("flow_id")
        .agg(F.sort_array(F.collect_list("rule")).alias("rules"))
    )
    return flows.join(rules, "flow_id", "left").select(
        "flow_id", "flow_limit",
        F.transform(
            F.coalesce(F.col("rules"), F.array().cast(rules.schema["rules"].dataType)),
            lambda r: r.dropFields("sort_id"),
        ).alias("rules"),
    )


# --- Loading a snapshot ---------------------------------------------------------------


def load_flows(spark: SparkSession, tables_dir: str, mode: int = 0) -> tuple[Flow, ...]:
    return _flows(spark, tables_dir, read_table(spark, tables_dir, "strategies"), mode)


def load_draft_flows(spark: SparkSession, tables_dir: str) -> tuple[Flow, ...]:
    """All crawler flows, also those that no strategy gives a limit yet; none has a limit here."""
    no_limit = F.lit(None).cast("double").alias("crawler_blacklist_thresholds")
    return _flows(spark, tables_dir, read_table(spark, tables_dir, "process_info").select("id", no_limit).distinct(), 0)


def _flows(spark: SparkSession, tables_dir: str, strategies: DataFrame, mode: int) -> tuple[Flow, ...]:
    df = flow_rule_lists(
        read_table(spark, tables_dir, "process_info"),
        strategies,
        read_table(spark, tables_dir, "scoring_rules"),
        read_table(spark, tables_dir, "rule_names"),
        mode,
    )
    rows = df.collect()
    flows = []
    for row in sorted(rows, key=lambda r: r["flow_id"]):
        rules = tuple(
            ScoringRule(r["rule_id"], r["feature"], r["status"], r["arg0"], r["arg1"], r["weight"])
            for r in row["rules"]
        )
        flows.append(Flow(row["flow_id"], row["flow_limit"], rules))
    return tuple(flows)


def load_critical_patterns(spark: SparkSession, tables_dir: str) -> tuple[str, ...]:
    df = read_table(spark, tables_dir, "critical_pages").select("critical_page_match_expression")
    rows = df.collect()
    return tuple(sorted({r[0] for r in rows if r[0] is not None}))


def load_filter_patterns(spark: SparkSession, tables_dir: str) -> tuple[str, ...]:
    rows = read_table(spark, tables_dir, "filter_rules").select("value").collect()
    return tuple(sorted({r[0] for r in rows if r[0] is not None}))


def load_classify_patterns(spark: SparkSession, tables_dir: str) -> dict:
    df = read_table(spark, tables_dir, "classify_rules").select("expression", "flight_type", "operation_type")
    groups: dict = {}
    for r in df.collect():
        if r["expression"] is None or r["flight_type"] not in (0, 1) or r["operation_type"] not in (0, 1):
            continue
        groups.setdefault((r["flight_type"], r["operation_type"]), set()).add(r["expression"])
    return {k: tuple(sorted(v)) for k, v in groups.items()}


def load_extraction_rules(spark: SparkSession, tables_dir: str) -> tuple[ExtractionRule, ...]:
    rows = read_table(spark, tables_dir, "analyze_rules").collect()
    return tuple(ExtractionRule(r.asDict()) for r in sorted(rows, key=lambda r: r["id"]))


def address_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct known-bad addresses as a one-column DataFrame (never collected)."""
    return (read_table(spark, tables_dir, "address_blacklist")
            .select(F.col("ip_name").alias("bad_addr"))
            .where(F.col("bad_addr").isNotNull())
            .distinct())


def load_detection_rules(spark: SparkSession, tables_dir: str, mode: int = 0) -> RuleSnapshot:
    return RuleSnapshot(
        critical_patterns=load_critical_patterns(spark, tables_dir),
        flows=load_flows(spark, tables_dir, mode),
    )


def load_preprocess_rules(spark: SparkSession, tables_dir: str) -> RuleSnapshot:
    return RuleSnapshot(
        filter_patterns=load_filter_patterns(spark, tables_dir),
        classify_patterns=load_classify_patterns(spark, tables_dir),
        extraction_rules=load_extraction_rules(spark, tables_dir),
    )
