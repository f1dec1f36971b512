"""Prepare documents for training: screen, remove repeats, redact and pack, one stored stage after another.

Every stage takes documents with doc_id, text and any other columns, whatever their names. Null and
empty texts are clean and unlike any other text, so they stay. Rows that repeat a doc_id stay or go
together. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.near_copies import link_near_copies
from botsieve.llm.packing import pack_documents
from botsieve.llm.passages import remove_shared_passages
from botsieve.llm.secrets import find_secrets, redact
from botsieve.llm.tokens import default_vocabulary
from botsieve.llm.toxicity import reject_toxic, train_on_labels
from botsieve.session import delete_folder, scratch_dir, shuffles_removed, stages_removed, store
from botsieve.sources.tables import read_table


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars brought up to date if it is one of them."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def _texts_alone(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a change to doc_id and text. The other columns travel in one, so that none has the name of a new column."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    changed = change(docs.select("doc_id", "text", *[F.struct(*others).alias("_others")] * bool(others)))
    return _with_length(changed.select("doc_id", "text", *(F.col("_others")[c].alias(c) for c in others)), docs.columns)


def screen_toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out toxic documents. The model learns from the labelled ones among `docs`."""
    model = train_on_labels(docs.select("doc_id", "text"), read_table(spark, tables_dir, "labels"))
    return _texts_alone(docs, lambda texts: reject_toxic(texts, model))


def drop_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep long passages only where they occur first, and leave out documents that held nothing else."""
    return _texts_alone(docs, lambda texts: remove_shared_passages(texts).filter((F.col("n_removed") == 0) | (F.trim("text") != "")))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest doc_id."""
    repeats = link_near_copies(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in texts by a mark."""
    return _texts_alone(docs, lambda texts: redact(find_secrets(texts)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences: one row for each piece of a document, with its token ids."""
    return pack_documents(docs, default_vocabulary(), keep_ids=True)


STAGES = [
    ("toxicity", screen_toxicity),
    ("shared_passages", drop_shared_passages),
    ("near_copies", keep_one_near_copy),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table documents. Each stage's rows are stored, read by the next, and then deleted."""
    docs, stored = read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        folder = scratch_dir(spark, name)
        with stages_removed(spark), shuffles_removed(spark):
            store(stage(spark, docs, tables_dir), folder)
        if stored:
            delete_folder(spark, stored)
        docs, stored = spark.read.parquet(folder), folder
    return docs
