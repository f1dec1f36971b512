"""The live blacklist of a running detection stream.

Every entry ever published is one row of a table stored by the hour in which it expires, so a
micro-batch reads only the few hours in which its hits can meet a live entry. The table makes
replays harmless: a batch that runs again finds its own entries live and adds none. Entries can
also be passed on to a key-value store that other systems ask; a batch that was interrupted
between the two steps passes its entries on when it runs again, and a store keeps the keys it has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators import blacklist as bl
from botsieve.session import path_exists
from botsieve.sources.tables import read_or_empty

SCHEMA = "key string, hit_time timestamp, value string, expires_at timestamp, batch_id long"
HOUR = 3600


class LiveBlacklist:
    """Published entries under one folder, and the store (see ``sources.keyvalue``) that mirrors them, if any.

    ``clock`` gives the time at which entries reach the store, which decides how long they still live there.
    """

    def __init__(self, root: str, store=None, clock: Callable[[], dt.datetime] | None = None):
        self.root, self.store = root.rstrip("/"), store
        self.clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))

    def read(self, spark: SparkSession) -> DataFrame:
        """All entries ever published."""
        return read_or_empty(spark, self.root, SCHEMA).select("key", "hit_time", "value", "expires_at", "batch_id")

    def _expiring_between(self, spark: SparkSession, first_hour: int, last_hour: int) -> DataFrame:
        folders = [f"{self.root}/expiry_hour={hour}" for hour in range(first_hour, last_hour + 1)]
        found = [f for f in folders if path_exists(spark, f)]
        if not found:
            return spark.createDataFrame([], SCHEMA)
        return spark.read.schema(SCHEMA).option("basePath", self.root).parquet(*found)

    def publish(self, hits: DataFrame, batch_id: int) -> None:
        """Add the entries of one micro-batch's hits (see ``operators.blacklist.hits_from_verdicts``)."""
        spark = hits.sparkSession
        span = hits.agg(F.unix_seconds(F.min("hit_time")), F.unix_seconds(F.max("hit_time"))).first()
        if span[0] is None:
            return
        hours = span[0] // HOUR, (span[1] + bl.ENTRY_LIFE_SECONDS) // HOUR
        added = bl.entries_to_publish(hits, self._expiring_between(spark, *hours))
        (added.select("*", F.lit(int(batch_id)).cast("long").alias("batch_id"),
                      F.floor(F.unix_seconds("expires_at") / HOUR).alias("expiry_hour"))
         .write.mode("append").partitionBy("expiry_hour").parquet(self.root))
        if self.store is not None:
            own = self._expiring_between(spark, *hours).where(F.col("batch_id") == int(batch_id))
            self.store.publish(bl.alive_at(own.withColumn("expires_ms", F.unix_millis("expires_at")), self.clock()))
