"""Publishing processed lines to Kafka topics.

Search records go to one topic and booking records to another, each line as
the message value with a NULL key. Spark's Kafka sink is at-least-once: after
a failure a replayed micro-batch publishes its lines again, and the transport
format carries no line id to deduplicate on. Consumers that need exact counts
read the ``routed_lines`` folder, which the stream writes idempotently per
batch, instead of the topics.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KafkaTopics:
    """Where lines go. Another ``sink`` format with ``options`` of its own can take the place of Kafka."""

    bootstrap_servers: str
    search_topic: str = "search-records"
    booking_topic: str = "booking-records"
    sink: str = "kafka"
    options: dict[str, str] = field(default_factory=dict)


def publish_routed_lines(routed: DataFrame, topics: KafkaTopics) -> None:
    """Write ``(topic, line)`` rows to their topics; Kafka needs its connector on the classpath."""
    (routed.select(
        F.lit(None).cast("string").alias("key"),
        F.col("line").alias("value"),
        F.when(F.col("topic") == "search", F.lit(topics.search_topic))
        .otherwise(F.lit(topics.booking_topic)).alias("topic"))
     .write.format(topics.sink).mode("append")
     .option("kafka.bootstrap.servers", topics.bootstrap_servers)
     .options(**topics.options)
     .save())
