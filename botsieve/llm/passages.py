"""Remove passages that documents share, with Spark's own functions only.

A passage is a run of whole lines with at least PASSAGE_WORDS words. Every line starts one shortest
such run and ends another. A longer run that occurs twice is covered by shortest runs that occur
twice, so comparing these finds all of it, wherever it stands and however long its lines are. Of
runs with equal bytes the first occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.frames import once
from botsieve.session import materialize
from botsieve.sources.tables import read_table

#: Words that a run of lines needs to be removed; shorter repeated runs are left alone.
PASSAGE_WORDS = 50


def _words(line: Column) -> Column:
    """Words of a line, counted as its spaces plus one; a blank line has none."""
    return F.when(F.trim(line) == "", 0).otherwise(F.length(line) - F.length(F.translate(line, " ", "")) + 1)


def shortest_passages(text: Column, passage_words: int = PASSAGE_WORDS) -> Column:
    """Array of (first, last, digest): the shortest passages of a text that start or end at each line that is not blank.

    The digest is the first half of a SHA-256 over those of the lines.
    """
    def bounds(line_of: Column) -> Column:
        # line_of has the line of each word. Words begin lines where it changes; its end counts as a change.
        begins = F.filter(F.sequence(F.lit(0), F.size(line_of)), lambda w: ~F.get(line_of, w).eqNullSafe(F.get(line_of, w - 1)))
        pair = lambda first, last: F.get(line_of, first).cast("long") * 2**32 + F.get(line_of, last)
        return F.array_distinct(F.array_compact(F.concat(
            F.transform(begins, lambda w: pair(w, w + (passage_words - 1))),
            F.transform(begins, lambda w: pair(w - passage_words, w - 1)))))

    def digests(lines: Column) -> Column:
        # More words than a passage needs would not change where one starts or ends.
        line_of = F.flatten(F.transform(lines, lambda line, k: F.array_repeat(k, F.least(_words(line), F.lit(passage_words)))))
        return once(F.transform(lines, lambda line: F.sha2(line, 256)), lambda hashes: F.transform(
            once(line_of, bounds), lambda pair: once(F.struct(
                F.shiftright(pair, 32).cast("int").alias("first"), pair.bitwiseAND(2**32 - 1).cast("int").alias("last")),
                lambda p: F.struct(p["first"].alias("first"), p["last"].alias("last"), F.substring(F.unhex(F.sha2(F.array_join(
                    F.slice(hashes, p["first"] + 1, p["last"] - p["first"] + 1), ""), 256)), 1, 16).alias("digest")))))

    return once(F.split(text, "\n"), digests)


def shared_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """doc_id, first and last line of each shortest passage that occurs earlier too, by doc_id, then line.

    A passage that overlaps its own first occurrence, as in a line repeated many times, is no second one.
    """
    places = materialize(docs.select("doc_id", F.inline(shortest_passages(F.col("text"), passage_words))))
    repeated = places.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("origin")).filter("n > 1")
    return places.join(repeated, "digest").filter("doc_id <> origin.doc_id or first > origin.last").select("doc_id", "first", "last")


def remove_shared_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Documents without passages that an earlier document, or the same one, has already; adds n_removed, in lines.

    Every row stays, even if its whole text is a repeated passage and becomes empty. Null and
    empty texts and rows without a doc_id pass unchanged. Rows should not repeat a doc_id: such
    rows lose the lines at the same positions.
    """
    docs = docs.drop("n_removed")
    removals = shared_passages(docs.filter("doc_id is not null and text is not null"), passage_words)
    removals = removals.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("_removed"))
    removed = F.array_distinct(F.flatten(F.transform("_removed", lambda p: F.sequence(p["first"], p["last"]))))
    marked = docs.join(removals.select("doc_id", removed.alias("_removed")), "doc_id", "left")
    left = once(F.split("text", "\n"), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_removed"), lambda k: F.get(lines, k)))
    return marked.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))) \
        .withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0))).drop("_removed").select(*docs.columns, "n_removed")


def documents_without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, with long passages kept only where they occur first."""
    return remove_shared_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
