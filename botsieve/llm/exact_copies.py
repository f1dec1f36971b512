"""Find documents whose texts are equal apart from the case of A-Z, and keep the latest of each group.

Counting quotient filters tell which fingerprints occur more than once. Each partition builds its
own filter: a fingerprint's high bits (quotient) choose a block, its low bits (remainder) are kept
sorted in the block with a count. Filters of partitions merge without loss by merging the sorted
remainders of equal blocks. Only documents whose fingerprint counts more than one are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.frames import map_texts
from botsieve.session import materialize
from botsieve.sources.tables import read_table

#: Bits of a fingerprint that choose its block; the other bits are the remainder.
QUOTIENT_BITS = 12
REMAINDER_BITS = 64 - QUOTIENT_BITS
LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Tasks over which the digests of one group of copies are spread.
SALTS = 16
#: Copies whose texts one task compares with the one that stays; it travels once for each such share of its group.
COPIES_PER_TASK = 1_000
BLOCK = "quotient int, remainders binary, counts binary"


def _blocks(fingerprints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each quotient with its sorted remainders and their counts."""
    values, at = np.unique(fingerprints, return_inverse=True)
    totals = np.bincount(at, counts, len(values)).astype("<i8")
    quotients = (values >> np.uint64(REMAINDER_BITS)).astype(np.int32)
    remainders = values & np.uint64((1 << REMAINDER_BITS) - 1)
    names, begins = np.unique(quotients, return_index=True)
    ends = [*begins[1:], len(values)]
    return pa.RecordBatch.from_arrays([
        pa.array(names, pa.int32()), pa.array([remainders[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
        pa.array([totals[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())], ["quotient", "remainders", "counts"])


def _salted_join(many: DataFrame, one: DataFrame, key: str, salts: Column) -> DataFrame:
    """Inner join of many rows with one row for each key. The rows of a key go to `salts` tasks, so a large group of copies is split."""
    salted = many.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), salts).cast("long"))
    repeated = one.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1)))
    return salted.join(repeated, [key, "_salt"]).drop("_salt")


def build_filters(prints: DataFrame) -> DataFrame:
    """One counting quotient filter over the column `fingerprint` for each partition, of 16 bytes for each of its rows at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate([np.empty(0, np.int64), *(batch.column(0).to_numpy(zero_copy_only=False) for batch in batches)])
        if len(values):
            yield _blocks(values.view(np.uint64), np.ones(len(values)))

    return prints.select("fingerprint").mapInArrow(run, BLOCK)


def repeated_fingerprints(filters: DataFrame) -> DataFrame:
    """Merge the filters of all partitions and list the fingerprints that count more than one."""
    def merge(block: pa.Table) -> pa.Table:
        quotient = np.uint64(block.column("quotient")[0].as_py()) << np.uint64(REMAINDER_BITS)
        remainders = np.frombuffer(b"".join(block.column("remainders").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(block.column("counts").to_pylist()), "<i8")
        values, at = np.unique(remainders, return_inverse=True)
        return pa.table({"fingerprint": (values[np.bincount(at, counts) > 1] | quotient).view(np.int64)})

    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long")


def group_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    A null text counts as empty, and empty texts are copies of each other. Of equal texts the row
    with the largest doc_id stays. Rows without a doc_id are left out; of rows that repeat a
    doc_id with equal texts, all count in group_size and all are marked like the first.
    """
    def digests(texts: list[str]) -> dict[str, list]:
        raw = [t.encode().lower() for t in texts]  # lower() of bytes changes A-Z only
        return {"fingerprint": np.array([xxhash.xxh3_64_intdigest(r) for r in raw], np.uint64).view(np.int64),
                "text_sha256": [hashlib.sha256(r).hexdigest() for r in raw]}

    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    prints = materialize(map_texts(docs, "fingerprint long, text_sha256 string", digests))
    suspects = prints.join(repeated_fingerprints(build_filters(prints)), "fingerprint", "left_semi")
    groups = suspects.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.filter("group_size > 1")
    members = materialize(_salted_join(suspects, groups, "text_sha256", F.lit(SALTS).cast("long")).select("doc_id", "keep_id", "group_size").distinct())

    text = F.translate(F.coalesce("text", F.lit("")), *LETTERS)
    # The number of copies grows with the corpus, so they are merged with the texts at every size, not broadcast at some.
    texts = materialize(docs.join(members.hint("merge"), "doc_id").select("doc_id", "keep_id", "group_size", text.alias("text")).distinct())
    stays = texts.filter("doc_id = keep_id").select("keep_id", "group_size", F.col("text").alias("_kept_text"))
    differs = F.raise_error(F.lit("texts with one SHA-256 digest differ"))
    shares = F.floor(F.col("group_size") / COPIES_PER_TASK) + 1
    checked = _salted_join(texts, stays, "keep_id", shares).select(
        "doc_id", F.when(F.col("text") == F.col("_kept_text"), F.col("keep_id")).otherwise(differs).alias("keep_id"))
    found = checked.join(members.select("doc_id", "group_size"), "doc_id")
    return prints.join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by equal text and mark which copy stays."""
    return group_copies(read_table(spark, tables_dir, "documents"))
