import datetime as dt

from pyspark.sql import functions as F

from botsieve.operators import blacklist as bl
from botsieve.sources.keyvalue import PartitionWriter, TableStore

AS_OF = dt.datetime(2026, 3, 16, 5, 30, tzinfo=dt.timezone.utc)
AS_OF_MS = int(AS_OF.timestamp() * 1000)
SCHEMA = "key_exp_time string, key string, value string, year int, month int, day int, hour int"


def backups(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_expiry_boundary(spark):
    rows = [(str(AS_OF_MS + 999), "k1", "v", 2026, 3, 16, 5), (str(AS_OF_MS + 1000), "k2", "v", 2026, 3, 16, 5)]
    alive = bl.alive_at(bl.latest_entries(backups(spark, rows)), AS_OF).collect()
    assert [(r["key"], r["ttl_seconds"]) for r in alive] == [("k2", 1)]


def test_latest_entry_numeric_and_ties(spark):
    rows = [("9" * 3, "k", "small", 2026, 3, 16, 5), ("1000", "k", "a", 2026, 3, 16, 5),
            (" 1000 ", "k", "b", 2026, 3, 16, 4), ("n/a", "k", "bad", 2026, 3, 16, 4),
            ("", "j", "empty", 2026, 3, 16, 4)]
    got = bl.latest_entries(backups(spark, rows)).collect()
    assert [(r["key"], r["value"], r["expires_ms"]) for r in got] == [("k", "b", 1000)]


def test_backup_hours_and_anti_join(spark):
    rows = [(str(AS_OF_MS + 5000), "a", "v", 2026, 3, 16, 5), (str(AS_OF_MS + 5000), "b", "v", 2026, 3, 16, 4),
            (str(AS_OF_MS + 5000), "c", "v", 2026, 3, 16, 3)]
    scanned = backups(spark, rows).where(bl.backup_hours_filter(AS_OF))
    assert sorted(r["key"] for r in scanned.collect()) == ["a", "b"]
    live = spark.createDataFrame([("a",)], "key string")
    kept = bl.absent_from(bl.alive_at(bl.latest_entries(scanned), AS_OF), live).collect()
    assert [r["key"] for r in kept] == ["b"]


def test_entries_from_verdicts(spark):
    hit = lambda t, s, up=True: {"flow_id": "FL01", "flow_score": s, "flow_limit": 31.0, "is_up_limited": up,
                                 "strategy_code": "FL01", "hit_rules": ["1"], "hit_time": t}
    t1 = dt.datetime(2026, 3, 16, 1, 0, 3)
    t2 = dt.datetime(2026, 3, 16, 1, 0, 6)
    schema = ("window_end timestamp, remote_addr string, verdicts array<struct<flow_id:string,flow_score:double,"
              "flow_limit:double,is_up_limited:boolean,strategy_code:string,hit_rules:array<string>,hit_time:timestamp>>")
    df = spark.createDataFrame([(t1, "1.2.3.4", [hit(t1, 90.0)]), (t2, "1.2.3.4", [hit(t2, 40.0)]),
                                (t2, "1.2.3.4", [hit(t2, 31.999999999999996)]),
                                (t2, "5.6.7.8", [hit(t2, 99.0, up=False)])], schema)
    rows = bl.entries_from_verdicts(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["key"] == "bl:1.2.3.4:FL01" and r["value"] == "1.2.3.4|FL01|40.0|FL01"
    assert r["key_exp_time"] == str(int((t2.replace(tzinfo=dt.timezone.utc).timestamp() + 3600) * 1000))
    assert (r["year"], r["month"], r["day"], r["hour"]) == (2026, 3, 16, 1)


class FileStore:
    """A made-up key-value store kept in a local file, standing in for a live store in tests."""

    def __init__(self, path):
        self.path = path

    def _read(self):
        import json
        import os
        if not os.path.exists(self.path):
            return {}
        with open(self.path) as fh:
            return {k: tuple(v) for k, v in (json.loads(line) for line in fh)}

    def exists(self, key):
        return key in self._read()

    def set(self, key, value, ttl):
        import json
        with open(self.path, "a") as fh:
            fh.write(json.dumps([key, [value, ttl]]) + "\n")


def test_writers(spark, scratch):
    import os
    import tempfile
    path = os.path.join(tempfile.mkdtemp(prefix="kv-"), "store.jsonl")
    FileStore(path).set("live", "x", 5)
    entries = spark.createDataFrame([("live", "y", 10), ("new", "z", 20)], "key string, value string, ttl_seconds long")
    PartitionWriter(lambda: FileStore(path)).publish(entries)
    assert FileStore(path)._read() == {"live": ("x", 5), "new": ("z", 20)}
    store = TableStore(scratch)
    store.publish(entries)
    assert sorted(r["key"] for r in store.read(spark).collect()) == ["live", "new"]


def test_idempotent_backup_write(spark, scratch):
    entries = spark.createDataFrame([("1", "k", "v", 2026, 3, 16, 5)], SCHEMA)
    bl.write_backup(entries, scratch, batch_id=3)
    bl.write_backup(entries, scratch, batch_id=3)
    assert spark.read.parquet(scratch).count() == 1
    scan = spark.read.parquet(scratch).where(bl.backup_hours_filter(AS_OF))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "isnotnull(year" in plan


def test_archive_replay_in_later_hour_adds_nothing(spark, scratch):
    from botsieve.plans.archive import append_hourly
    rows = spark.createDataFrame([(1, dt.datetime(2026, 3, 16, 1, 0, 5)), (2, None)], "line_id long, event_time timestamp")
    append_hourly(rows, scratch, batch_id=7, run_time=dt.datetime(2026, 3, 16, 9, 0, tzinfo=dt.timezone.utc))
    append_hourly(rows, scratch, batch_id=7, run_time=dt.datetime(2026, 3, 16, 11, 0, tzinfo=dt.timezone.utc))
    got = sorted((r["line_id"], r["hour"]) for r in spark.read.parquet(scratch).collect())
    assert got == [(1, 1), (2, 9)]


def test_restoring_again_adds_nothing(spark, sf0001, scratch):
    from botsieve.plans import blacklist
    backup = f"{scratch}/backup"
    first, emptied = TableStore(f"{scratch}/live"), TableStore(f"{scratch}/emptied", AS_OF)
    rows = [(str(AS_OF_MS + 5000), "a", "v", 2026, 3, 16, 5), (str(AS_OF_MS + 500), "b", "v", 2026, 3, 16, 4)]
    assert first.live_keys(spark).count() == 0
    bl.write_backup(backups(spark, rows), backup)
    assert [tuple(r)[::3] for r in blacklist.restore_from_folder(spark, backup, emptied, AS_OF).collect()] == [("a", 5)]
    assert blacklist.restore_from_folder(spark, backup, emptied, AS_OF).count() == 0
    assert [r["key"] for r in emptied.read(spark).collect()] == ["a"]
