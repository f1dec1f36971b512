"""Crawler detection over processed search records.

The jobs here import processed search lines, compute the eight window
features, score them against the crawler flows and pick one offending
record per client address and window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.text import any_full_match
from botsieve.operators import blacklist as bl
from botsieve.operators import features as feat
from botsieve.operators import records as rec
from botsieve.operators import scoring
from botsieve.session import materialize, scratch_dir
from botsieve.sources import rules as rules_mod
from botsieve.sources import tables
from botsieve.sources.keyvalue import TableStore

DETECTION_COLUMNS = ["window_end", "remote_addr", "request", "flow_id", "flow_score",
                     "flow_limit", "hit_rules"]


def imported_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.import_processed_lines(tables.search_lines(spark, tables_dir))


def critical_flag(snapshot: rules_mod.RuleSnapshot) -> Column:
    return any_full_match(F.col("request"), snapshot.critical_patterns)


class Detection:
    """Feature and scoring plan over a set of search records and one rule snapshot.

    A stream passes the ``groups`` of its closed windows (see ``features.per_window``) in place of records.
    """

    def __init__(self, records: DataFrame | None, snapshot: rules_mod.RuleSnapshot,
                 windowing: feat.Windowing = feat.DEFAULT_WINDOWING, short_gap_limit: float = 10.0,
                 groups: DataFrame | None = None):
        self.records = records
        self.snapshot = snapshot
        self.windowing = windowing
        critical = critical_flag(snapshot)
        self.tables = (feat.closed_tables(feat.closed_groups(groups, critical), windowing) if groups
                       else feat.batch_tables(records, critical, windowing))
        self.groups = feat.scored_groups(self.tables, short_gap_limit)

    def record_features(self) -> DataFrame:
        return feat.record_features(self.records, self.groups, self.windowing)

    def scored_groups(self) -> DataFrame:
        return scoring.with_verdicts(self.groups, self.snapshot.flows)

    def offending_groups(self) -> DataFrame:
        return self.scored_groups().where(F.col("offending_score").isNotNull())

    def offenders(self) -> DataFrame:
        return scoring.offender_per_address(self.offending_groups())

    def detections_blocked(self, backup_root: str | None = None, store=None) -> DataFrame:
        """Detections, with their blacklist entries published and backed up.

        Folders that the caller does not name are made under the checkpoint folder.
        """
        groups = materialize(self.offending_groups())
        spark = groups.sparkSession
        bl.record_entries(groups, backup_root or scratch_dir(spark, "blacklist-backup"),
                          store or TableStore(scratch_dir(spark, "blacklist")))
        return detections(groups)


def detections(offending: DataFrame) -> DataFrame:
    """One row per offending (window_end, address) with its chosen verdict."""
    return scoring.offender_per_address(offending).select(
        "window_end", "remote_addr", "request",
        F.col("best.flow_id").alias("flow_id"),
        F.round(F.col("best.flow_score"), 4).alias("flow_score"),
        F.col("best.flow_limit").alias("flow_limit"),
        F.col("best.hit_rules").alias("hit_rules"),
    )


def detection(spark: SparkSession, tables_dir: str) -> Detection:
    return Detection(imported_records(spark, tables_dir),
                     rules_mod.load_detection_rules(spark, tables_dir))


# --- Queries ------------------------------------------------------------------------------


def import_processed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed search lines with exactly 19 fields, as typed records."""
    return imported_records(spark, tables_dir)


def reject_processed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed search lines without exactly 19 fields, with the count found."""
    return rec.reject_processed_lines(tables.search_lines(spark, tables_dir))


def critical_page_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshot = rules_mod.load_detection_rules(spark, tables_dir)
    return imported_records(spark, tables_dir).select(
        "line_id", critical_flag(snapshot).alias("critical"))


def address_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imported_records(spark, tables_dir).select(
        "line_id", "remote_addr", feat.address_block(F.col("remote_addr")).alias("block"))


def ip_block_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection(spark, tables_dir).tables.blocks.select("window_end", "block", "requests")


def ip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection(spark, tables_dir).tables.addresses.select("window_end", "remote_addr", "requests")


def critical_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection(spark, tables_dir).tables.addresses.select(
        "window_end", "remote_addr", "critical_requests")


def distinct_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection(spark, tables_dir).tables.addresses.select(
        "window_end", "remote_addr", F.col("user_agents").cast("long"))


def distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection(spark, tables_dir).tables.addresses.select(
        "window_end", "remote_addr", F.col("routes").cast("long"))


def critical_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection(spark, tables_dir).tables.addresses.select(
        "window_end", "remote_addr", F.col("sessions").cast("long"))


def _address_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = detection(spark, tables_dir).tables
    return t.addresses.select(*feat.PLACE, "window_end").join(
        t.visits.select(*feat.PLACE, "visits"), feat.PLACE, "left")


def critical_min_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _address_visits(spark, tables_dir).select(
        "window_end", "remote_addr", feat.min_gap(F.col("visits")).alias("min_gap_seconds"))


def critical_min_gap_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    visits = F.coalesce(F.col("visits"), F.array().cast("array<struct<sec:bigint,n:bigint>>"))
    return _address_visits(spark, tables_dir).select(
        "window_end", "remote_addr", feat.min_gap_legacy(visits).alias("min_gap_seconds"))


def critical_short_gaps(spark: SparkSession, tables_dir: str, limit_seconds: float = 10.0) -> DataFrame:
    t = detection(spark, tables_dir).tables
    return t.requests.where(F.col("critical")).select(
        "window_end", "remote_addr", "request",
        feat.short_gaps(F.col("visits"), limit_seconds).alias("short_gaps"))


def critical_visit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = detection(spark, tables_dir).tables
    return t.visits.select("window_end", "remote_addr", feat.gap_list(F.col("visits")).alias("gaps"))


def window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection(spark, tables_dir).record_features()


def flows_with_limits(spark: SparkSession, tables_dir: str, mode: int = 0) -> DataFrame:
    return rules_mod.flows_with_limits(tables.read_table(spark, tables_dir, "process_info"),
                                       tables.read_table(spark, tables_dir, "strategies"), mode)


def flow_rule_lists(spark: SparkSession, tables_dir: str, mode: int = 0) -> DataFrame:
    return rules_mod.flow_rule_lists(
        tables.read_table(spark, tables_dir, "process_info"),
        tables.read_table(spark, tables_dir, "strategies"),
        tables.read_table(spark, tables_dir, "scoring_rules"),
        tables.read_table(spark, tables_dir, "rule_names"), mode)


def rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = detection(spark, tables_dir)
    return (d.record_features()
            .select("line_id", F.explode(scoring.rule_hit_rows(d.snapshot.flows)).alias("h"))
            .select("line_id", "h.flow_id", "h.rule_id", "h.value", "h.hit", "h.earned"))


def record_verdicts(d: Detection) -> DataFrame:
    return d.record_features().select(
        "line_id", "window_end", "remote_addr", "request",
        F.explode(scoring.verdicts(d.snapshot.flows, F.col("window_end"))).alias("v"))


def flow_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_verdicts(detection(spark, tables_dir)).select("line_id", "v.flow_id", "v.flow_score")


def flow_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_verdicts(detection(spark, tables_dir)).select(
        "line_id", "v.flow_id", "v.flow_score", "v.flow_limit", "v.is_up_limited",
        "v.strategy_code", "v.hit_rules", "v.hit_time")


def offending_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = detection(spark, tables_dir)
    groups = (d.scored_groups().where(F.col("offending_score").isNotNull())
              .select("window_end", "remote_addr", "request", "offending_score"))
    keyed = d.records.where(F.col("event_time").isNotNull()).select(
        "line_id", feat.scoring_window_end(F.col("event_time"), d.windowing).alias("window_end"),
        "remote_addr", "request")
    return keyed.join(groups, ["window_end", "remote_addr", "request"]).select(
        "line_id", "window_end", "remote_addr", "request", "offending_score")


def offender_per_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detection(spark, tables_dir).offenders().select(
        "window_end", "remote_addr", "request", "offending_score")


def detect_crawlers_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offending client addresses per window with the verdict of their chosen record."""
    return detection(spark, tables_dir).detections_blocked()
