"""Placement on a storage tree: shares, slots, and which documents move when weights change."""

from dataclasses import replace

from pyspark.sql import functions as F

from botsieve.llm import sharding
from botsieve.llm.sharding import Shard


def places(spark, *trees, rows=20_000):
    keys = spark.range(rows)
    return keys.select(*(sharding.shard_path(F.col("id"), tree).alias(f"at_{k}") for k, tree in enumerate(trees))).collect()


def test_shares_follow_weights(spark):
    tree = [Shard("a", "a1", 0, 1), Shard("a", "a1", 1, 2), Shard("a", "a2", 2, 3), Shard("b", "b1", 3, 4), Shard("b", "b1", 4, 0)]
    found = [int(r[0].rsplit("/", 1)[1]) for r in places(spark, tree)]
    for shard in tree:
        assert abs(found.count(shard.shard) / len(found) - shard.weight / 10) < 0.015


def test_a_new_region_takes_documents_only_into_itself(spark):
    tree = sharding.even_tree(8)
    moved = [r for r in places(spark, tree, sharding.with_new_region(tree)) if r[0] != r[1]]
    assert {r[1] for r in moved} == {"/region-of-8/rack-of-8/8"} and 0.09 < len(moved) / 20_000 < 0.13


def test_movement_stays_in_subtrees_whose_weight_changes(spark):
    tree = sharding.even_tree(12)
    heavier = [replace(s, weight=3.0) if s.shard == 5 else s for s in tree]
    changed, rack = "/region-1/", "/region-1/rack-2/"
    for before, after in places(spark, tree, heavier):
        if before != after:
            assert after.startswith(changed)
            if before.startswith(changed):
                assert after.startswith(rack)
                assert not before.startswith(rack) or after == f"{rack}5"


def test_slots_have_no_gaps_and_odd_rows_are_placed(spark, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED_TOGETHER", 50)
    rows = [(k, f"text {k}", "clash") for k in range(500)] + [(None, None, None)] * 40 + [(3, "text 3", "clash")] * 30 + [(600, "é" * 40_000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    tree = sharding.even_tree(3)
    found = sharding.place_documents(frame, tree, sharding.with_new_region(tree)).collect()
    assert len(found) == len(rows)
    slots, shards = {}, {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
        shards.setdefault(r["doc_id"], set()).add(r["shard"])
        assert r["grown_shard"] in (r["shard"], 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shards.values())
    assert {(r["size"], r["text_crc32"]) for r in found if r["doc_id"] is None} == {(1, 0)}
    assert next(r["size"] for r in found if r["doc_id"] == 600) == 80_001
    assert sharding.place_documents(frame.filter("false"), tree, tree).count() == 0
