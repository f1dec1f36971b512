"""What running streams keep and how much they take at a time: row limits, the 24-hour batch log, published lines."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from botsieve.streaming import batch_log

NOON = dt.datetime(2026, 3, 16, 12, 0, tzinfo=dt.timezone.utc)


def write_lines(folder, name, ids):
    """A file of made-up lines in row groups of four rows."""
    os.makedirs(folder, exist_ok=True)
    times = pa.array([NOON + dt.timedelta(seconds=k) for k in ids], pa.timestamp("us", "UTC"))
    rows = pa.table({"line_id": pa.array(ids, pa.int64()), "source_partition": pa.array([k % 3 for k in ids], pa.int32()),
                     "arrived_at": times, "value": [None if k == 5 else f"line {k} é" for k in ids]})
    pq.write_table(rows, f"{folder}/{name}.parquet", row_group_size=4)


def test_batch_log_forgets_after_a_day(spark, scratch):
    def stored():
        return {r[0] for r in spark.read.parquet(scratch).select("stream_batch_id").collect()}

    def alive(now):
        return {r["stream_batch_id"] for r in batch_log.read(spark, scratch, now).collect()}

    record = lambda batch_id: {"stream_batch_id": batch_id, "source_count": 10, "servers_count_map": {"s1": 10}}
    for batch_id, minutes in enumerate([0, 10, 70]):
        batch_log.append(spark, scratch, record(batch_id), NOON + dt.timedelta(minutes=minutes))
    batch_log.append(spark, scratch, record(1), NOON + dt.timedelta(minutes=10))  # a replay
    day = dt.timedelta(hours=24)
    assert alive(NOON) == {0, 1, 2} and batch_log.read(spark, scratch, NOON).count() == 3
    assert alive(NOON + day) == {1, 2} and alive(NOON + day + dt.timedelta(minutes=10)) == {2}
    # An hour later the place of the first hour is used again, and what it held is gone.
    batch_log.append(spark, scratch, record(3), NOON + day + dt.timedelta(hours=1))
    assert stored() == {2, 3}
