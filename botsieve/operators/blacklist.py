"""Expiring blacklist entries: creation from verdicts, hourly backups and restore.

An entry is keyed ``bl:<address>:<flow id>`` and lives 3,600 s after the hit.
Entries are backed up as Parquet partitioned by the UTC hour of the write, so
a restore reads only the partitions of the current and the previous hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.text import utc_wall_clock
from botsieve.session import materialize

ENTRY_LIFE_SECONDS = 3600
KEY_PREFIX = "bl"


def hour_parts(ts: Column) -> list[Column]:
    """year, month, day, hour of an instant in UTC."""
    wall = utc_wall_clock(ts)
    return [F.year(wall).alias("year"), F.month(wall).alias("month"),
            F.dayofmonth(wall).alias("day"), F.hour(wall).alias("hour")]


def hits_from_verdicts(scored: DataFrame) -> DataFrame:
    """remote_addr, flow_id, hit_time, score: each flow that an address exceeded in a window, with its highest score.

    ``scored`` holds window_end, remote_addr and a ``verdicts`` array.
    """
    over = (scored.select("remote_addr", F.explode("verdicts").alias("v"))
            .where(F.col("v.is_up_limited"))
            .select("remote_addr", "v.flow_id", "v.hit_time", "v.flow_score"))
    return over.groupBy("remote_addr", "flow_id", "hit_time").agg(F.round(F.max("flow_score"), 4).alias("score"))


def entry_key() -> Column:
    return F.concat_ws(":", F.lit(KEY_PREFIX), "remote_addr", "flow_id")


def entry_value(score: Column) -> Column:
    return F.concat_ws("|", "remote_addr", "flow_id", score.cast("string"), "flow_id")


def entries_from_verdicts(scored: DataFrame, life_seconds: int = ENTRY_LIFE_SECONDS) -> DataFrame:
    """One entry per (address, flow) over its limit: latest hit, then highest score.

    The max of a struct is a partial aggregate, so a hot address is combined map-side.
    """
    latest = (hits_from_verdicts(scored).groupBy("remote_addr", "flow_id")
              .agg(F.max(F.struct("hit_time", "score")).alias("last")))
    expires = F.col("last.hit_time") + F.make_interval(secs=F.lit(life_seconds))
    return latest.select(
        entry_key().alias("key"),
        entry_value(F.col("last.score")).alias("value"),
        expires.alias("expires_at"),
        F.unix_millis(expires).cast("string").alias("key_exp_time"),
        *hour_parts(F.col("last.hit_time")),
    )


def entries_to_publish(hits: DataFrame, live: DataFrame, life_seconds: int = ENTRY_LIFE_SECONDS) -> DataFrame:
    """key, hit_time, value, expires_at of the entries that a series of hits adds to a live blacklist.

    Each key's hits are taken in order of time. A hit adds an entry unless the key is still live
    then; it neither overwrites nor extends a live entry. ``live`` holds key and expires_at of
    entries published before. A key has at most one hit per window, so its list is bounded by the
    time that ``hits`` span.
    """
    entry_type = "array<struct<hit_time:timestamp,value:string>>"
    listed = hits.groupBy(entry_key().alias("key")).agg(
        F.sort_array(F.collect_list(F.struct("hit_time", entry_value(F.col("score")).alias("value")))).alias("hits"))
    before = live.groupBy("key").agg(F.max("expires_at").alias("live_until"))

    def take(state: Column, hit: Column) -> Column:
        added = F.struct((hit["hit_time"] + F.make_interval(secs=F.lit(life_seconds))).alias("live_until"),
                         F.concat(state["added"], F.array(hit)).alias("added"))
        return F.when(hit["hit_time"] < state["live_until"], state).otherwise(added)

    start = F.struct("live_until", F.array().cast(entry_type).alias("added"))
    return (listed.join(before, "key", "left")
            .select("key", F.inline(F.aggregate("hits", start, take)["added"]))
            .select("key", "hit_time", "value", (F.col("hit_time") + F.make_interval(secs=F.lit(life_seconds))).alias("expires_at")))


def write_backup(entries: DataFrame, root: str, batch_id: int | None = None) -> None:
    """Append entries as Parquet under year/month/day/hour folders.

    With a batch id the write is idempotent: the batch's own partitions are
    overwritten on replay (dynamic partition overwrite), other data is kept.
    """
    cols = ["key_exp_time", "key", "value", "year", "month", "day", "hour"]
    if batch_id is None:
        entries.select(*cols).write.mode("append").partitionBy("year", "month", "day", "hour").parquet(root)
        return
    (entries.select(*cols).withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "day", "hour", "batch_id").parquet(root))


def record_entries(scored: DataFrame, backup_root: str, store, as_of: dt.datetime | None = None) -> DataFrame:
    """Back up the entries of scored groups by hour and publish them with the life they have left at ``as_of``.

    By default that is the time of the latest hit, which is when a job over past data would have run.
    """
    entries = materialize(entries_from_verdicts(scored))
    write_backup(entries, backup_root)
    timed = entries.withColumn("expires_ms", F.col("key_exp_time").cast("long"))
    if as_of is None:
        last = timed.agg(F.max("expires_ms")).first()[0]
        if last is None:
            return entries
        as_of = dt.datetime.fromtimestamp(last / 1000 - ENTRY_LIFE_SECONDS, dt.timezone.utc)
    store.publish(alive_at(timed, as_of))
    return entries


def backup_hours_filter(as_of: dt.datetime) -> Column:
    """Predicate on the partition columns selecting the hour of ``as_of`` and the one before."""
    t = as_of.astimezone(dt.timezone.utc) if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    cond = None
    for h in (t, t - dt.timedelta(hours=1)):
        term = ((F.col("year") == h.year) & (F.col("month") == h.month)
                & (F.col("day") == h.day) & (F.col("hour") == h.hour))
        cond = term if cond is None else (cond | term)
    return cond


def expires_ms(key_exp_time: Column) -> Column:
    """Expiry text trimmed of white space and read as a decimal integer, else NULL."""
    trimmed = F.regexp_replace(key_exp_time, "^\\s+|\\s+$", "")
    return F.when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast("long"))


def latest_entries(backups: DataFrame) -> DataFrame:
    """One row per key: greatest expiry (as a number), ties to the greatest value text."""
    typed = backups.select("key", "value", expires_ms(F.col("key_exp_time")).alias("expires_ms")) \
        .where(F.col("expires_ms").isNotNull())
    return (typed.groupBy("key").agg(F.max(F.struct("expires_ms", "value")).alias("m"))
            .select("key", F.col("m.value").alias("value"), F.col("m.expires_ms").alias("expires_ms")))


def alive_at(entries: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Entries with at least one whole second left at ``as_of``, with ttl_seconds."""
    t = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    as_of_ms = int(round(t.timestamp() * 1000))
    left = F.col("expires_ms") - F.lit(as_of_ms)
    return (entries.where(left >= 1000)
            .withColumn("ttl_seconds", F.floor(left / 1000).cast("long")))


def absent_from(entries: DataFrame, live_keys: DataFrame) -> DataFrame:
    """Entries whose key is not in the live store (anti-join on exact text)."""
    return entries.join(live_keys.select(F.col("key")).distinct(), "key", "left_anti")
