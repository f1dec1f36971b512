"""Audit how the sources of each language differ in the words they use.

Terms are counted in one pass over the texts. The terms that tell a source from its language most
are found without ranking its whole vocabulary: a term that the source uses more, the language
uses less and that sorts earlier is always ahead, whatever the totals. So each partition keeps
only terms that fewer than `k` others beat in all three (a skyband), these are merged, and only
what is left is ranked by exact value. Distances between sources are sums over all terms, built up
in blocks of terms.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.llm.frames import ROWS_AT_A_TIME
from botsieve.session import materialize
from botsieve.sources.tables import read_table

#: Documents of a language that must use a term, and terms reported for each source.
LEAST_DOCUMENTS, TOP_TERMS = 30, 50
#: Uses added to every count, so that an unused term has a rate too. Rates are per billion uses.
SMOOTHING, SCALE = 5, 1_000_000_000
#: Letters in lower case and all bytes of other alphabets; everything else separates terms.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Terms that a task counts before it passes them on, terms compared at a time, and parts in which skybands are merged.
HELD_TERMS, BLOCK_TERMS, MERGE_PARTS = 300_000, 4_096, 16
COUNTED = "lang string, source string, term string, uses long, docs long"


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, uses, docs): uses of each term and documents using it.

    Null texts, languages and sources count as empty. Every group also has a row for the empty
    term, with 0 uses, so that groups without any term are kept.
    """
    def rows(uses: dict, users: dict) -> pa.RecordBatch:
        groups = [(*group, len(terms) + 1) for group, terms in uses.items()]
        return pa.RecordBatch.from_arrays([
            pa.array([g[0] for g in groups for _ in range(g[2])], pa.string()),
            pa.array([g[1] for g in groups for _ in range(g[2])], pa.string()),
            pa.array([t for terms in uses.values() for t in (b"", *terms)], pa.binary()).cast(pa.string()),
            pa.array([n for terms in uses.values() for n in (0, *terms.values())], pa.int64()),
            pa.array([n for group, terms in uses.items() for n in (0, *(users[group][t] for t in terms))], pa.int64()),
        ], names=["lang", "source", "term", "uses", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, users = defaultdict(Counter), defaultdict(Counter)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_A_TIME):
                for lang, source, text in zip(*(c.to_pylist() for c in whole.slice(at, ROWS_AT_A_TIME).columns)):
                    terms = (text or "").encode().translate(LETTERS).split()
                    uses[lang or "", source or ""].update(terms)
                    users[lang or "", source or ""].update(set(terms))
                if sum(map(len, uses.values())) > HELD_TERMS:
                    yield rows(uses, users)
                    uses, users = defaultdict(Counter), defaultdict(Counter)
        yield rows(uses, users)

    counted = docs.select("lang", "source", "text").mapInArrow(run, COUNTED)
    return counted.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))


def _rate(uses: str, total: str) -> Column:
    """Smoothed uses per SCALE, rounded down, plus one; by exact whole numbers of up to 38 digits."""
    whole = lambda text: f"cast({text} as decimal(20,0))"
    # Without any term there is nothing to rate, but Spark may still work out the rate of unused ones.
    return F.expr(f"1 + ({SCALE} * ({whole(uses)} + {SMOOTHING})) div greatest({whole(total)} + {SMOOTHING} * {whole('terms')}, 1)")


def keep_skyband(used: DataFrame, k: int) -> DataFrame:
    """In each partition, the terms of each (lang, source) that fewer than `k` others there beat.

    A term beats another if its source uses it at least as much, its language at most as much and
    it sorts earlier. Rows come in an order in which a term follows all that beat it, so only the
    terms kept so far are held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, terms, common = None, [], np.zeros(0, np.int64)
        for batch in batches:
            kept = []
            for row, (lang, source, term, lang_uses) in enumerate(zip(
                    *(batch.column(c).to_pylist() for c in ("lang", "source", "term", "lang_uses")))):
                if group != (lang, source):
                    group, terms, common = (lang, source), [], np.zeros(0, np.int64)
                at = bisect_left(terms, term)
                if np.count_nonzero(common[:at] <= lang_uses) < k:
                    terms.insert(at, term)
                    common = np.insert(common, at, lang_uses)
                    kept.append(row)
            yield batch.take(pa.array(kept, pa.int64()))

    ordered = used.sortWithinPartitions("lang", "source", F.desc("uses"), "lang_uses", "term")
    return ordered.mapInArrow(run, used.schema)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def distinctive_terms(used: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms whose rate in a source exceeds that in its language most."""
    rated = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "uses", "lang_uses", (_rate("uses", "total") - _rate("lang_uses", "lang_total")).alias("value"))
    # A term below zero beats no term above it, so those can go first.
    found = keep_skyband(rated.filter("uses > 0 and value > 0"), top)
    merged = keep_skyband(found.repartition("lang", "source", F.pmod(F.xxhash64("term"), F.lit(MERGE_PARTS))), top)
    return _ranked(merged.withColumnRenamed("term", "item"), "term").filter(F.col("rank") <= top)


def source_distances(used: DataFrame, groups: DataFrame) -> DataFrame:
    """For each source the summed differences of all term rates from every other source of its language."""
    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1)).cast("long")
    rates = used.join(groups, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", _rate("uses", "total").alias("rate"))
    unused = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source",
                           _rate("0", "total").alias("rate"))

    def compare(rates: pa.Table, unused: pa.Table) -> pa.Table:
        """Differences over one block of terms; a source without a term has its rate for unused terms."""
        lang, sources = unused.column("lang")[0].as_py(), unused.column("source").to_pylist()
        at = {source: k for k, source in enumerate(sources)}
        terms = rates.column("term").combine_chunks().dictionary_encode()
        table = np.tile(unused.column("rate").to_numpy(), (len(terms.dictionary), 1))
        table[terms.indices.to_numpy(), [at[s] for s in rates.column("source").to_pylist()]] = rates.column("rate").to_numpy()
        apart = np.array([np.abs(table - table[:, [k]]).sum(0) for k in range(len(sources))])
        return pa.table({"lang": [lang] * apart.size, "source": np.repeat(np.array(sources, object), len(sources)),
                         "item": sources * len(sources), "value": apart.ravel()})

    compared = rates.groupBy("lang", "block").cogroup(unused.groupBy("lang", "block")).applyInArrow(
        compare, "lang string, source string, item string, value long")
    return _ranked(compared.filter("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) over documents with lang, source and text.

    Part `pair` ranks the other sources of the language by distance, part `term` the `top` terms that
    a source uses more than its language. Only terms in at least `least_documents` documents of the
    language count. Ties go to the item that sorts first by its bytes. Nulls count as empty; a
    repeated row is a document like any other; an empty table has no rows; other columns are ignored.
    """
    by_term = Window.partitionBy("lang", "term")
    counted = count_terms(docs).select(
        "*", F.sum("uses").over(by_term).alias("lang_uses"), F.sum("docs").over(by_term).alias("lang_docs"),
        (F.row_number().over(by_term.orderBy("source")) == 1).alias("first"))
    kept = materialize(counted.filter((F.col("lang_docs") >= least_documents) | (F.col("term") == "")))
    in_lang = Window.partitionBy("lang")
    groups = kept.groupBy("lang", "source").agg(
        F.sum("uses").alias("total"), F.count_if(F.col("first") & (F.col("term") != "")).alias("own")).select(
        "lang", "source", "total", F.sum("total").over(in_lang).alias("lang_total"), F.sum("own").over(in_lang).alias("terms"))
    groups, used = materialize(groups), kept.filter("term <> ''")
    return source_distances(used, groups).unionByName(distinctive_terms(used, groups, top))


def document_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the vocabulary of all document sources, to find odd ones before they are mixed."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
