"""End-to-end batch jobs chaining preprocessing, detection and the blacklist."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators import records as rec
from botsieve.operators.monitoring import snapshot_json
from botsieve.operators.preprocess import RECORD_COLUMNS
from botsieve.plans import detect, monitoring
from botsieve.plans import preprocess as pre
from botsieve.session import scratch_dir, stages_removed
from botsieve.sources import rules as rules_mod
from botsieve.sources import tables
from botsieve.sources.keyvalue import TableStore


@dataclass(frozen=True)
class BatchOutputs:
    """Folders written by ``run_batch``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def raw_to_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw access lines through preprocessing and search routing into crawler detection.

    Processed search records feed detection directly, without the text round
    trip; rejected, static, booking and unlabeled lines never reach it. Processed
    records, rejects and blacklist entries are stored under the checkpoint folder.
    """
    return preprocess_and_detect(spark, tables_dir, BatchOutputs(scratch_dir(spark, "batch")))


def preprocess_and_detect(spark: SparkSession, tables_dir: str, out: BatchOutputs) -> DataFrame:
    """Store processed records, rejects and blacklist entries under ``out``; return the detections."""
    plan = pre.plan(spark, tables_dir)
    plan.rejects.write.mode("overwrite").parquet(out.path("rejects"))
    plan.records().write.mode("overwrite").parquet(out.path("processed"))
    searches = spark.read.parquet(out.path("processed")).where(F.col("behavior_type") == "Query")
    found = detect.Detection(searches.select(*RECORD_COLUMNS), rules_mod.load_detection_rules(spark, tables_dir))
    return found.detections_blocked(out.path("blacklist_backup"), TableStore(out.path("blacklist")))


def booking_detection(spark: SparkSession, tables_dir: str) -> detect.Detection:
    """Seat-hoarding flows over booking records: the features of crawler detection with other rules and limits."""
    bookings = rec.import_processed_lines(tables.booking_lines(spark, tables_dir))
    return detect.Detection(bookings, rules_mod.load_detection_rules(spark, tables_dir, mode=1))


def seat_hoarding_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses over the limit of a seat-hoarding flow (mode 1), per window of bookings."""
    return booking_detection(spark, tables_dir).detections_blocked()


def booking_records_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking record with its verdict from each seat-hoarding flow."""
    return detect.record_verdicts(booking_detection(spark, tables_dir)).select(
        "line_id", "v.flow_id", "window_end", "remote_addr", "v.flow_score", "v.flow_limit", "v.is_up_limited",
        "v.hit_rules")


def run_batch(spark: SparkSession, tables_dir: str, output_root: str) -> BatchOutputs:
    """Run the whole batch job and write every output as Parquet.

    Writes processed records, rejects, search and booking lines in transport
    format, traffic per server, its expiring snapshots, offenders, and blacklist entries: the live
    store and its hourly backups. Intermediate stages are deleted at the end.
    """
    out = BatchOutputs(output_root)
    with stages_removed(spark):
        preprocess_and_detect(spark, tables_dir, out).write.mode("overwrite").parquet(out.path("offenders"))
        monitoring.traffic_monitoring(spark, tables_dir).write.mode("overwrite").parquet(out.path("server_metrics"))
    snapshots = snapshot_json(spark.read.parquet(out.path("server_metrics")))
    snapshots.write.mode("overwrite").parquet(out.path("server_snapshots"))
    rec.route_lines(spark.read.parquet(out.path("processed"))).write.mode("overwrite").partitionBy("topic").parquet(
        out.path("lines"))
    return out
