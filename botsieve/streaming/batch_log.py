"""One record for each micro-batch of the last 24 hours: throughput, traffic per server and rule version.

Records are stored by hour in a ring of 25 places. A new hour takes the place of the one 25 hours
before and replaces all it held, so the log never holds more than a day and an hour, without a job
that cleans it up. Readers also leave out what has expired by their own time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators.monitoring import RETENTION_SECONDS
from botsieve.session import path_exists
from botsieve.sources.tables import read_or_empty
from botsieve.streaming.runner import write_batch

HOUR = 3600
PLACES = RETENTION_SECONDS // HOUR + 1
SCHEMA = ("stream_batch_id long, rule_version string, end_time timestamp, application_name string, application_id string, "
          "source_count long, cost_ms long, count_per_millis double, servers_count_map map<string,long>, "
          "snapshot string, expires_at timestamp")


def append(spark: SparkSession, root: str, record: dict, end_time: dt.datetime) -> None:
    """Store a batch's record, which lives for 24 hours from ``end_time``. A replay in the same hour replaces it."""
    hour = int(end_time.timestamp()) // HOUR
    whole = record | {"end_time": end_time, "expires_at": end_time + dt.timedelta(seconds=RETENTION_SECONDS)}
    row = spark.createDataFrame([whole], SCHEMA)
    place = f"{root}/place={hour % PLACES}"
    if path_exists(spark, f"{place}/hour={hour}"):
        write_batch(row, f"{place}/hour={hour}", record["stream_batch_id"])
    else:
        (row.select("*", F.lit(hour).alias("hour"), F.col("stream_batch_id").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("hour", "batch_id").parquet(place))


def read(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """The records alive at ``now``, by default the clock's time; of a batch that ran twice, the later one."""
    now = now or dt.datetime.now(dt.timezone.utc)
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    alive = read_or_empty(spark, root, SCHEMA).where(F.col("expires_at") > F.lit(now).cast("timestamp"))
    return alive.groupBy("stream_batch_id").agg(F.max_by(F.struct(*names), "end_time").alias("record")).select("record.*")
