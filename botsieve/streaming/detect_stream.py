"""Continuous crawler detection over processed search lines.

The stream imports 19-field lines, keeps one watermarked aggregate per
(window, address, request) in the state store, and receives each window once,
when the watermark passes its end (append mode). ``foreachBatch`` then rolls
the closed groups up to address and block level, scores them with the last
good rules, writes offenders (with the rule version), adds new hits to the
live blacklist and backs its entries up. A replayed batch changes none of
them. A second query archives the imported records by hour; a bounded run uses
it to score the windows still open when the input ends.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botsieve.operators import blacklist as bl
from botsieve.operators import features as feat
from botsieve.operators import records as rec
from botsieve.operators.blacklist import hour_parts
from botsieve.operators.rule_checks import LastGoodRules
from botsieve.plans.detect import DETECTION_COLUMNS, Detection, detections
from botsieve.session import materialize, stages_removed
from botsieve.sources import rules as rules_mod
from botsieve.streaming.live_blacklist import LiveBlacklist
from botsieve.streaming.runner import read_batches, run_together, watermark_of, write_batch

DEFAULT_WATERMARK = "10 minutes"
DEFAULT_TRIGGER = "3 seconds"

OFFENDER_SCHEMA = ("window_end timestamp, remote_addr string, request string, flow_id string, "
                   "flow_score double, flow_limit double, hit_rules array<string>, rule_version string")


@dataclass(frozen=True)
class DetectOutputs:
    """Output folder of the stream, and optionally a key-value store that mirrors the live blacklist."""

    root: str
    store: object | None = None

    @property
    def live(self) -> LiveBlacklist:
        return LiveBlacklist(self.path("blacklist"), self.store)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def imported(lines: DataFrame) -> DataFrame:
    return rec.import_processed_lines(lines).where(F.col("event_time").isNotNull())


def detection_rules(mode: int = 0) -> LastGoodRules:
    """The critical pages and flows of a running stream."""
    return LastGoodRules(partial(rules_mod.load_detection_rules, mode=mode),
                         ("critical_pages", "process_info", "strategies", "scoring_rules", "rule_names"))


def score_closed_windows(spark: SparkSession, groups: DataFrame, batch_id: int, tables_dir: str, out: DetectOutputs,
                         windowing: feat.Windowing = feat.DEFAULT_WINDOWING, rules: LastGoodRules | None = None) -> None:
    """Score the windows that closed in one micro-batch, with the last good rules, and blacklist who is over a limit.

    Faulty rule rows are reported in ``faulty_rules``. Intermediate stages are deleted afterwards.
    """
    rules = rules or detection_rules()
    snapshot = rules.load(spark, tables_dir)
    with stages_removed(spark):
        scored = materialize(Detection(None, snapshot, windowing, groups=groups).offending_groups())
        offenders = detections(scored).withColumn("rule_version", F.lit(snapshot.version))
        version = spark.createDataFrame([(int(batch_id), snapshot.version)], "stream_batch_id long, rule_version string")
        jobs = [lambda: write_batch(offenders, out.path("offenders"), batch_id),
                lambda: bl.write_backup(bl.entries_from_verdicts(scored), out.path("blacklist_backup"), batch_id),
                lambda: out.live.publish(bl.hits_from_verdicts(scored), batch_id),
                lambda: write_batch(version, out.path("rule_versions"), batch_id)]
        if rules.faults:
            jobs.append(lambda: write_batch(rules.fault_rows(spark), out.path("faulty_rules"), batch_id))
        run_together(spark, *jobs)


def start(spark: SparkSession, lines: DataFrame, tables_dir: str, out: DetectOutputs,
          windowing: feat.Windowing = feat.DEFAULT_WINDOWING, watermark: str = DEFAULT_WATERMARK,
          trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
          mode: int = 0) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the detection query and the record archive query on one line stream."""
    records, rules = imported(lines), detection_rules(mode)
    groups = feat.stream_window_groups(records.withWatermark("event_time", watermark), windowing)
    detect_writer = (groups.writeStream.outputMode("append")
                     .option("checkpointLocation", out.path("_checkpoint/detect"))
                     .foreachBatch(lambda df, bid: score_closed_windows(spark, df, bid, tables_dir, out, windowing, rules)))
    archive = records.select("line_id", "event_time", "remote_addr", "request", "http_user_agent",
                             "session_id", "dep_city", "arr_city", *hour_parts(F.col("event_time")))
    archive_writer = (archive.writeStream.format("parquet").outputMode("append")
                      .option("checkpointLocation", out.path("_checkpoint/archive"))
                      .partitionBy("year", "month", "day", "hour")
                      .option("path", out.path("archive")))
    if available_now:
        detect_writer, archive_writer = (detect_writer.trigger(availableNow=True),
                                         archive_writer.trigger(availableNow=True))
    else:
        detect_writer, archive_writer = (detect_writer.trigger(processingTime=trigger),
                                         archive_writer.trigger(processingTime=trigger))
    return detect_writer.start(), archive_writer.start()


def open_windows(spark: SparkSession, out: DetectOutputs, tables_dir: str, watermark: dt.datetime,
                 windowing: feat.Windowing = feat.DEFAULT_WINDOWING, mode: int = 0) -> tuple[DataFrame, str]:
    """Groups over a limit in the windows that the watermark has not closed, from the archive, and the rule version.

    Used when a bounded input has been consumed: those windows will receive no
    more rows, so they are scored with the batch plan over archived records.
    """
    start_sec = int(watermark.timestamp()) - windowing.size_seconds
    first_hour = start_sec - start_sec % 3600
    # The hour predicate uses only partition columns, so the scan skips older hours.
    hour_start = F.unix_seconds(F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0), F.lit("UTC")))
    archived = (spark.read.parquet(out.path("archive"))
                .where(hour_start >= F.lit(first_hour))
                .where(F.unix_seconds("event_time") >= F.lit(start_sec)))
    snapshot = rules_mod.load_detection_rules(spark, tables_dir, mode)
    scored = Detection(archived, snapshot, windowing).offending_groups()
    return scored.where(F.col("window_end") > F.lit(watermark).cast("timestamp")), snapshot.version


def offenders(spark: SparkSession, out: DetectOutputs) -> DataFrame:
    return read_batches(spark, out.path("offenders"), OFFENDER_SCHEMA)


def result(spark: SparkSession, out: DetectOutputs, detect_query: StreamingQuery, tables_dir: str,
           windowing: feat.Windowing = feat.DEFAULT_WINDOWING, mode: int = 0) -> DataFrame:
    """Closed-window offenders plus those of windows still open at the end of the input."""
    closed = offenders(spark, out).select(*DETECTION_COLUMNS, "rule_version")
    tail, version = open_windows(spark, out, tables_dir, watermark_of(detect_query), windowing, mode)
    return closed.unionByName(detections(tail).withColumn("rule_version", F.lit(version)))
