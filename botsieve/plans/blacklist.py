"""Blacklist jobs: entries from verdicts, hourly backups and restore after a loss."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators import blacklist as bl
from botsieve.plans import detect
from botsieve.session import materialize, scratch_dir
from botsieve.sources import tables
from botsieve.sources.keyvalue import TableStore

# Point in time restore reports use when the caller gives none.
DEFAULT_AS_OF = dt.datetime(2026, 3, 16, 5, 30, 0, tzinfo=dt.timezone.utc)

BACKUP_COLUMNS = ["key_exp_time", "key", "value", "year", "month", "day", "hour"]


def _live_keys(spark: SparkSession, live_keys) -> DataFrame:
    if isinstance(live_keys, DataFrame):
        return live_keys.select("key")
    return spark.createDataFrame([(k,) for k in (live_keys or ())], "key string")


def blacklist_write(spark: SparkSession, tables_dir: str, backup_root: str | None = None,
                    store=None) -> DataFrame:
    """Expiring entries for every (address, flow) over its limit, published and backed up hourly.

    Folders that the caller does not name are made under the checkpoint folder.
    """
    return bl.record_entries(detect.detection(spark, tables_dir).scored_groups(),
                             backup_root or scratch_dir(spark, "blacklist-backup"),
                             store or TableStore(scratch_dir(spark, "blacklist")))


def blacklist_backup_scan(spark: SparkSession, tables_dir: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Backup rows of the hour of ``as_of`` and the hour before (partition filter)."""
    return tables.blacklist_backup(spark, tables_dir).where(bl.backup_hours_filter(as_of)) \
        .select(*BACKUP_COLUMNS)


def scan_backup_folder(spark: SparkSession, backup_root: str, as_of: dt.datetime) -> DataFrame:
    """The same scan over a folder written by ``write_backup``; missing hours are no error."""
    written = tables.read_or_empty(spark, backup_root, "key_exp_time string, key string, value string, "
                                                       "year int, month int, day int, hour int")
    return written.where(bl.backup_hours_filter(as_of)).select(*BACKUP_COLUMNS)


def latest_blacklist_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.latest_entries(tables.blacklist_backup(spark, tables_dir))


def blacklist_expiry_filter(spark: SparkSession, tables_dir: str,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return bl.alive_at(latest_blacklist_entry(spark, tables_dir), as_of).select(
        "key", "value", "expires_ms", "ttl_seconds")


def restore_absent_keys(spark: SparkSession, tables_dir: str, live_keys=(),
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    alive = blacklist_expiry_filter(spark, tables_dir, as_of)
    return bl.absent_from(alive, _live_keys(spark, live_keys)).select(
        "key", "value", "expires_ms", "ttl_seconds")


def publish_expiring_entries(spark: SparkSession, tables_dir: str, live_keys=(),
                             as_of: dt.datetime = DEFAULT_AS_OF, writer=None) -> DataFrame:
    """Publish restorable entries through ``writer``; returns the rows written.

    Without a writer the entries go to a table store under the session's
    checkpoint folder.
    """
    rows = restore_absent_keys(spark, tables_dir, live_keys, as_of).select("key", "value", "ttl_seconds")
    rows = rows.checkpoint() if spark.sparkContext.getCheckpointDir() else rows
    store = writer or TableStore(scratch_dir(spark, "published"))
    store.publish(rows)
    return rows


def _restore(scanned: DataFrame, live_keys: DataFrame, as_of: dt.datetime, store) -> DataFrame:
    """Publish the latest unexpired entry of each key that is not live, with its remaining life."""
    alive = bl.alive_at(bl.latest_entries(scanned), as_of)
    restored = materialize(bl.absent_from(alive, live_keys).select(
        "key", "value", F.timestamp_millis("expires_ms").alias("expires_at"), "ttl_seconds"))
    store.publish(restored)
    return restored


def blacklist_restore(spark: SparkSession, tables_dir: str, live_keys=(),
                      as_of: dt.datetime = DEFAULT_AS_OF, writer=None) -> DataFrame:
    """Rebuild the live blacklist from the backups of the current and previous hour.

    Runs on request only. Scans two hour partitions, keeps the latest entry
    per key, drops expired ones and keys already live, and publishes the rest
    with their remaining life.
    """
    return _restore(blacklist_backup_scan(spark, tables_dir, as_of), _live_keys(spark, live_keys), as_of,
                    writer or TableStore(scratch_dir(spark, "blacklist")))


def restore_from_folder(spark: SparkSession, backup_root: str, store: TableStore, as_of: dt.datetime) -> DataFrame:
    """The same restore from the backups that detection jobs wrote, into a store that may hold live keys."""
    return _restore(scan_backup_folder(spark, backup_root, as_of), store.live_keys(spark), as_of, store)


def blacklist_cycle(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish and back up what detection found until ``as_of``, lose the live blacklist and restore it.

    The loss is an empty store in place of the first one.
    """
    scored = detect.detection(spark, tables_dir).scored_groups().where(
        F.col("window_end") <= F.lit(as_of).cast("timestamp"))
    backup_root = scratch_dir(spark, "blacklist-backup")
    bl.record_entries(scored, backup_root, TableStore(scratch_dir(spark, "blacklist"), as_of), as_of)
    emptied = TableStore(scratch_dir(spark, "blacklist"), as_of)
    return restore_from_folder(spark, backup_root, emptied, as_of)
