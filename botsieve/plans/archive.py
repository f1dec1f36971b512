"""Archive of processed search records as hourly Parquet partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators.blacklist import hour_parts
from botsieve.operators.features import FEATURE_COLUMNS
from botsieve.operators.scoring import verdicts
from botsieve.plans import detect
from botsieve.session import materialize, scratch_dir
from botsieve.sources.merged_archive import HOUR, MergedArchive

#: Batches in which scored records reach the archive.
SCORED_BATCHES = 4


def _previous_run_hour(spark: SparkSession, root: str, batch_id: int) -> dt.datetime | None:
    """The hour an earlier run of this batch gave rows without an event time, if any."""
    try:
        earlier = spark.read.parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    row = (earlier.where((F.col("batch_id") == batch_id) & F.col("time_from_run"))
           .select("year", "month", "day", "hour").limit(1).collect())
    if not row:
        return None
    r = row[0]
    return dt.datetime(r["year"], r["month"], r["day"], r["hour"], tzinfo=dt.timezone.utc)


def append_hourly(records: DataFrame, root: str, batch_id: int,
                  archive_time: dt.datetime | None = None,
                  run_time: dt.datetime | None = None) -> None:
    """Append records under year/month/day/hour folders, idempotently per batch id.

    With ``archive_time`` every row goes under its UTC hour; otherwise under the
    hour of its event_time, and rows without one under the hour of the run.
    Re-running a batch overwrites only that batch's own partitions, and rows
    without an event time go under the hour the first run chose, so a replay
    in a later hour adds nothing.
    """
    spark = records.sparkSession
    if archive_time is not None:
        when = F.lit(archive_time).cast("timestamp")
        from_run = F.lit(False)
    else:
        run = _previous_run_hour(spark, root, int(batch_id)) or run_time or dt.datetime.now(dt.timezone.utc)
        when = F.coalesce(F.col("event_time"), F.lit(run).cast("timestamp"))
        from_run = F.col("event_time").isNull()
    (records.select("*", *hour_parts(when), from_run.alias("time_from_run"))
     .withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "day", "hour", "batch_id").parquet(root))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root)


def hourly_partitioned_append(spark: SparkSession, tables_dir: str, root: str | None = None,
                              batch_id: int = 0, archive_time: dt.datetime | None = None) -> DataFrame:
    """Archive imported search records and read the archive back."""
    root = root or scratch_dir(spark, "archive")
    records = detect.imported_records(spark, tables_dir).select(
        "line_id", "remote_addr", "request", "event_time")
    append_hourly(records, root, batch_id, archive_time)
    return read_archive(spark, root).select(
        "line_id", "remote_addr", "request", "event_time", "year", "month", "day", "hour")


def scored_records(found: detect.Detection) -> DataFrame:
    """Every search record with its window features and what each flow says about it, sorted by flow."""
    said = F.transform(verdicts(found.snapshot.flows, F.col("window_end")), lambda v: F.struct(
        v["flow_id"].alias("flow_id"), F.round(v["flow_score"], 4).alias("flow_score"), v["flow_limit"].alias("flow_limit"),
        v["is_up_limited"].alias("is_up_limited"), v["hit_rules"].alias("hit_rules")))
    return found.record_features().withColumn("verdicts", F.array_sort(said))


def scored_archive(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Archive all scored search records by the hour of their window, merge the small files and read the archive back.

    Records are appended in SCORED_BATCHES batches. An archive that exists already gets nothing twice.
    """
    archive = MergedArchive(spark, root or scratch_dir(spark, "scored-archive"))
    scored = materialize(scored_records(detect.detection(spark, tables_dir)))
    for batch_id in range(SCORED_BATCHES):
        archive.append(scored.where(F.pmod("line_id", F.lit(SCORED_BATCHES)) == batch_id), F.col("window_end"), batch_id)
    archive.merge()
    return archive.read().select("line_id", "window_end", "remote_addr", "request", *FEATURE_COLUMNS, "verdicts", *HOUR)
