"""Nearest neighbours of embeddings by multi-index hashing of learned binary codes.

A rotation learned from a sample turns each vector into a 64-bit code that keeps near vectors
near. Codes are cut into substrings, each with an index of its own. Two codes within a Hamming
radius agree in at least one substring up to an even share of that radius, so probing all values
within that share in every index finds every code within the radius. What is found is ranked by
exact distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.sources.tables import read_table

#: Rows from which the rotation and the radius are learned, at most.
SAMPLE_ROWS = 8_000
SUBSTRINGS = 8
#: Share of true neighbours in the sample that the chosen radius must retrieve.
WANTED_RECALL = 0.98
#: Rows in one index and queries that search it in one task.
INDEX_ROWS, QUERY_ROWS = 16_000, 2_000


class Codes:
    """The learned rotation and search radius."""

    def __init__(self, sample: np.ndarray, k: int):
        self.mean = sample.mean(0)
        centred = sample - self.mean
        bits = 8 * SUBSTRINGS
        _, axes = np.linalg.eigh(centred.T @ centred)
        axes = axes[:, ::-1][:, :bits]
        random = np.random.default_rng(0)
        if axes.shape[1] < bits:  # short vectors: random directions fill the code
            axes = np.hstack([axes, random.normal(size=(len(axes), bits - axes.shape[1]))])
        projected = centred @ axes
        turn = np.linalg.qr(random.normal(size=(bits, bits)))[0]
        for _ in range(30):  # alternate between the nearest corners of the cube and the best rotation to them
            u, _, v = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
            turn = (u @ v).T
        self.axes = axes @ turn
        self.radius = self._radius_for(sample, k)

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.axes > 0, axis=1)

    def _radius_for(self, sample: np.ndarray, k: int) -> int:
        codes, some = self(sample), slice(0, 200)
        apart = np.bitwise_count(codes[some, None] ^ codes[None]).sum(2)
        squares = (sample**2).sum(1)
        near = np.argsort(squares[None] - 2 * sample[some] @ sample.T, axis=1)[:, : k + 1]
        return int(np.quantile(np.take_along_axis(apart, near, 1), WANTED_RECALL, method="higher"))


def _search(codes: Codes, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """The k nearest rows of one index for each query."""
    table, wanted = codes(vectors), codes(queries)
    values = np.arange(256, dtype=np.uint8)
    near_values = np.bitwise_count(values[:, None] ^ values[None]) <= codes.radius // SUBSTRINGS
    order = np.argsort(table, axis=0, kind="stable")
    begins = np.stack([np.searchsorted(table[order[:, s], s], np.arange(257)) for s in range(SUBSTRINGS)])
    out = []
    for query_id, query, code in zip(query_ids, queries, wanted):
        found = np.zeros(len(ids), bool)
        for s in range(SUBSTRINGS):
            inside = np.repeat(near_values[code[s]], np.diff(begins[s]))
            found[order[inside, s]] = True
        rows = np.flatnonzero(found)
        rows = rows[np.bitwise_count(table[rows] ^ code).sum(1) <= codes.radius]
        rows = rows[ids[rows] != query_id]
        if len(rows) < k:  # a lonely query: look at the whole index
            rows = np.flatnonzero(ids != query_id)
        distance = np.sqrt(((vectors[rows] - query) ** 2).sum(1))
        best = np.lexsort((ids[rows], distance))[:k]
        out += [(query_id, ids[r], d) for r, d in zip(rows[best], distance[best])]
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, score: the k nearest rows by Euclidean distance for each query, itself left out.

    Both inputs have vec_id and embedding. Vectors that are null, zero, hold null or non-finite
    components or are of another length than most take no part. Equal distances rank by vec_id.
    Rows are dealt to indexes of bounded size, and every block of queries searches every index.
    """
    valid = (F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    pick = lambda frame: frame.filter(valid).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    vectors, queries = pick(vectors), pick(queries)
    length = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").head()
    schema = "query_id long, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = F.size("embedding") == length["n"]
    vectors, queries = vectors.filter(same), queries.filter(same)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS)
    codes = Codes(np.array([r["embedding"] for r in sample.collect()]), k)
    indexes, blocks = 1 + length["count"] // INDEX_ROWS, 1 + queries.count() // QUERY_ROWS
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("index", part(indexes)).withColumn("block", every(blocks))
    right = queries.withColumn("block", part(blocks)).withColumn("index", every(indexes))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        def numbers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = [c.flatten().to_numpy() for c in table.column("embedding").chunks]
            return table.column("vec_id").to_numpy(), np.concatenate([np.empty(0), *flat]).reshape(table.num_rows, -1)

        found = _search(codes, *numbers(rows), *numbers(asked), k) if rows.num_rows and asked.num_rows else []
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = left.groupBy("index", "block").cogroup(right.groupBy("index", "block")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, to sample how crowded the corpus is."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
