"""Appending to an hourly archive again, merging it again, and merges that are interrupted."""

import pytest
from pyspark.sql import functions as F

from botsieve.sources.merged_archive import MergedArchive


def test_rows_stay_the_same_through_merges_and_replays(spark, scratch):
    archive, at = MergedArchive(spark, scratch), F.timestamp_seconds(F.col("sec"))
    batch = lambda k: spark.createDataFrame([(k * 10 + n, 3600 * n + k) for n in range(3)], "id long, sec long")
    rows = lambda: sorted((r["id"], r["hour"]) for r in archive.read().collect())
    expected = lambda batches: sorted((k * 10 + n, n) for k in batches for n in range(3))
    archive.append(batch(0), at, 0)
    assert archive.merge() == 0 and rows() == expected([0])  # a single file needs no merge
    archive.append(batch(1), at, 1)
    archive.append(batch(1), at, 1)
    assert rows() == expected([0, 1])
    assert archive.merge() == 3 and rows() == expected([0, 1])
    assert archive.merge() == 0 and rows() == expected([0, 1])
    archive.append(batch(0), at, 0)
    archive.append(batch(2).where("id < 22"), at, 2)
    assert rows() == sorted(expected([0, 1, 2]))[:-1]
    assert archive.merge() == 2 and rows() == sorted(expected([0, 1, 2]))[:-1]


def test_an_interrupted_merge_changes_nothing(spark, scratch, monkeypatch):
    archive, at = MergedArchive(spark, scratch), F.timestamp_seconds(F.col("id"))
    for k in range(2):
        archive.append(spark.createDataFrame([(k,)], "id long"), at, k)
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", lambda *_: 1 / 0)  # the note is what it would write next
        with pytest.raises(ZeroDivisionError):
            archive.merge()
    assert sorted(r["id"] for r in archive.read().collect()) == [0, 1]
    assert archive.merge() == 1 and sorted(r["id"] for r in archive.read().collect()) == [0, 1]
