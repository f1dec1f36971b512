"""The live blacklist of the detection stream: which hits add entries, replays, and rules that break meanwhile."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from botsieve.operators import blacklist as bl
from botsieve.streaming.live_blacklist import LiveBlacklist

T0 = dt.datetime(2026, 3, 16, 1, 0, 0)
HITS = "remote_addr string, flow_id string, hit_time timestamp, score double"
RULE_TABLES = ["critical_pages", "process_info", "strategies", "scoring_rules", "rule_names"]


def hit(seconds, score=50.0, address="10.0.0.1"):
    return address, "FL01", T0 + dt.timedelta(seconds=seconds), score


class Recorder:
    """A made-up store that notes what it is given."""

    def __init__(self):
        self.given = []

    def publish(self, entries):
        self.given.append(sorted((r["key"], r["ttl_seconds"]) for r in entries.collect()))


def test_a_live_entry_is_neither_overwritten_nor_extended(spark, scratch):
    live = LiveBlacklist(f"{scratch}/live")
    live.publish(spark.createDataFrame([hit(1800, 99.0), hit(3600), hit(0), hit(3, address="fd01::2")], HITS), 0)
    live.publish(spark.createDataFrame([hit(7199), hit(7203)], HITS), 1)
    live.publish(spark.createDataFrame([], HITS), 2)
    found = [((r["hit_time"] - T0).seconds, r["value"], r["expires_at"] - r["hit_time"]) for r in live.read(spark).orderBy("key", "hit_time").collect()]
    hour = dt.timedelta(hours=1)
    mine = "10.0.0.1|FL01|50.0|FL01"
    assert found == [(0, mine, hour), (3600, mine, hour), (7203, mine, hour), (3, "fd01::2|FL01|50.0|FL01", hour)]


def test_a_replayed_batch_adds_nothing_and_reaches_the_store(spark, scratch):
    store = Recorder()
    live = LiveBlacklist(f"{scratch}/live", store, lambda: (T0 + dt.timedelta(seconds=3540)).replace(tzinfo=dt.timezone.utc))
    first = spark.createDataFrame([hit(-3600), hit(0), hit(60, address="10.0.0.2")], HITS)
    live.publish(first, 7)
    live.publish(first, 7)
    assert live.read(spark).count() == 3
    assert store.given == [[("bl:10.0.0.1:FL01", 60), ("bl:10.0.0.2:FL01", 120)]] * 2


def rule_folder(source, scratch, patterns):
    """A copy of the detection rules in which the critical pages also hold made-up patterns."""
    folder = f"{scratch}/rules"
    os.makedirs(folder, exist_ok=True)
    for name in RULE_TABLES:
        shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    pages = pq.read_table(f"{source}/critical_pages.parquet")
    extra = pa.table({"id": range(900, 900 + len(patterns)), "critical_page_match_expression": patterns}).cast(pages.schema)
    pq.write_table(pa.concat_tables([pages, extra]), f"{folder}/critical_pages.parquet")
    return folder
