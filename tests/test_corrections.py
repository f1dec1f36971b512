"""Late verdicts on small made-up processed lines."""

import datetime as dt

from botsieve.operators.records import FIELD_COUNT, SEPARATOR
from botsieve.plans import corrections
from botsieve.session import materialize
from botsieve.sources.rules import RuleSnapshot
from botsieve.sources.tables import LINE_SCHEMA, table_path

ARRIVED = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def test_only_what_features_need_is_sorted_and_stored(spark, tmp_path, monkeypatch):
    fields = ["NULL"] * FIELD_COUNT
    fields[2], fields[3], fields[5] = "/c", "10.0.0.1", "2026-03-16T00:00:00+00:00"
    lines = [(i, 0, ARRIVED, SEPARATOR.join(fields)) for i in range(3)]
    spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(table_path(str(tmp_path), "search_records"))
    stored = []
    monkeypatch.setattr(corrections, "materialize", lambda df: stored.append(set(df.columns)) or materialize(df))
    monkeypatch.setattr(corrections.rules_mod, "load_detection_rules", lambda *_: RuleSnapshot(critical_patterns=(), flows=()))
    assert corrections.late_verdict_corrections(spark, str(tmp_path)).collect() == []
    assert stored == [{*corrections.USED, "_range"}, {*corrections.USED, "latest"}]
