"""Continuous preprocessing of raw access lines in micro-batches.

Each micro-batch re-reads the rule tables (they are small; the version digest
is logged), runs the batch preprocessing plan on the new lines, and writes
processed records, rejects, routed transport lines and per-batch traffic
metrics. Every write is keyed by the batch id, so a replayed batch replaces
its own output and the result holds each accepted line exactly once across
restarts.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from botsieve.operators import monitoring as mon
from botsieve.operators import parse
from botsieve.operators import records as rec
from botsieve.operators.preprocess import Preprocess
from botsieve.operators.rule_checks import LastGoodRules
from botsieve.sources import rules as rules_mod
from botsieve.streaming import batch_log
from botsieve.streaming.runner import run_together, write_batch
from botsieve.streaming.sinks import KafkaTopics, publish_routed_lines

DEFAULT_TRIGGER = "3 seconds"


@dataclass(frozen=True)
class PreprocessOutputs:
    """Output folder of the stream, optionally Kafka topics for routed lines, and the clock that dates batches."""

    root: str
    kafka: KafkaTopics | None = None
    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def process_batch(spark: SparkSession, lines: DataFrame, batch_id: int, tables_dir: str,
                  out: PreprocessOutputs, rules: LastGoodRules | None = None) -> None:
    """Everything one micro-batch writes. Faulty rule rows are reported, and the last good rules used.

    The lines are read and split once, for three jobs that run side by side: records, rejects and traffic
    per server. Requests are counted before static ones are dropped. What is known about the
    batch as a whole goes into one record of the batch log.
    """
    started = time.monotonic()
    rules = rules or LastGoodRules()
    snapshot = rules.load(spark, tables_dir)
    split = parse.kept_once(parse.split_access_lines(lines)).persist()
    traffic: dict = {}
    try:
        plan = Preprocess(split, rules.columns, rules_mod.address_list(spark, tables_dir))

        def write_records() -> None:
            records = plan.records()
            write_batch(records, out.path("processed"), batch_id)
            processed = spark.read.schema(records.schema).parquet(f"{out.path('processed')}/batch_id={int(batch_id)}")
            routed = rec.route_lines(processed, rules.columns.transport_line)
            write_batch(routed, out.path("routed_lines"), batch_id)
            if out.kafka is not None:
                stored = spark.read.schema(routed.schema).parquet(f"{out.path('routed_lines')}/batch_id={int(batch_id)}")
                publish_routed_lines(stored, out.kafka)

        def write_rejects() -> None:
            write_batch(plan.rejects, out.path("rejects"), batch_id)
            if rules.faults:
                write_batch(rules.fault_rows(spark), out.path("faulty_rules"), batch_id)

        run_together(spark, write_records, write_rejects,
                     lambda: traffic.update(mon.traffic_summary(split).first().asDict()))
        cost_ms = int((time.monotonic() - started) * 1000)
        batch_log.append(spark, out.path("batch_log"), {
            "stream_batch_id": int(batch_id), "rule_version": snapshot.version,
            "application_name": spark.sparkContext.appName, "application_id": spark.sparkContext.applicationId,
            "cost_ms": cost_ms, "count_per_millis": traffic["source_count"] / cost_ms if cost_ms else None, **traffic,
        }, out.clock())
    finally:
        split.unpersist()


def start(spark: SparkSession, lines: DataFrame, tables_dir: str, out: PreprocessOutputs,
          trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Start continuous preprocessing of a line stream (see ``botsieve.streaming.sources``)."""
    rules = LastGoodRules()
    writer = (lines.writeStream
              .option("checkpointLocation", out.checkpoint)
              .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, tables_dir, out, rules)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
