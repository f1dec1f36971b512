"""Key-value publishing of expiring entries.

The live blacklist and monitoring snapshots belong in a key-value store with
per-key expiry. Publishing goes through a writer object so deployments can
plug in their store; two writers are provided:

* ``PartitionWriter`` opens one client per partition on the executors (the
  usual pattern for Redis-like stores) and sets each key with its time to live,
  skipping keys the store already holds.
* ``TableStore`` appends entries with their expiry to a Parquet table, for
  stores that are themselves tables, and for runs without an external store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.sources.tables import read_or_empty


class PartitionWriter:
    """Write ``(key, value, ttl_seconds)`` rows through a per-partition client.

    ``client_factory`` is called once per partition on the executor and must
    return an object with ``exists(key) -> bool``, ``set(key, value, ttl_seconds)``
    and optionally ``close()``.
    """

    def __init__(self, client_factory: Callable[[], object]):
        self.client_factory = client_factory

    def publish(self, entries: DataFrame) -> None:
        factory = self.client_factory

        def write_partition(rows):
            client = factory()
            try:
                for row in rows:
                    if not client.exists(row["key"]):
                        client.set(row["key"], row["value"], int(row["ttl_seconds"]))
            finally:
                close = getattr(client, "close", None)
                if close:
                    close()

        entries.select("key", "value", "ttl_seconds").foreachPartition(write_partition)


class TableStore:
    """A Parquet table of published entries with their expiry instant.

    ``now`` is the time of publishing, for runs over past data; by default the clock's.
    """

    def __init__(self, path: str, now: dt.datetime | None = None):
        self.path = path
        self.now = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")

    def publish(self, entries: DataFrame) -> None:
        (entries.select("key", "value", "ttl_seconds",
                        (self.now + F.make_interval(secs=F.col("ttl_seconds")))
                        .alias("expires_at"))
         .write.mode("append").parquet(self.path))

    def read(self, spark) -> DataFrame:
        return read_or_empty(spark, self.path, "key string, value string, ttl_seconds long, expires_at timestamp")

    def live_keys(self, spark) -> DataFrame:
        return self.read(spark).where(F.col("expires_at") > self.now).select("key").distinct()
