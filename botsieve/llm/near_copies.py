"""Find all documents with nearly the same word shingles, without comparing all pairs.

Two sets with a Jaccard similarity of at least t differ in a bounded number of shingles. So if a
hash deals every set's shingles to one group more than that, some group is the same in both sets.
The combination of shingles in each group is therefore an index key: rare sets of words find each
other, and frequent words alone bring nobody together. Documents that share a key are candidates
and are verified on their whole sets. Documents with equal sets form one class and are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.components import connected_components
from botsieve.llm.frames import give_back_memory, map_texts
from botsieve.session import materialize
from botsieve.sources.tables import read_table

#: Words in a shingle, and the similarity in percent from which documents are linked.
WIDTH, PERCENT = 5, 80
#: Groups beyond the bound on differences; a set needs keys for empty groups only if it has more of them.
SPARE_GROUPS = 2
#: Documents under one key of which all pairs are verified at once. Of longer lists, first each
#: document is verified against the smallest, then all pairs that are still in different components.
SHORT_LIST = 6
#: Keys that one task sorts, about.
KEYS_PER_BUCKET = 4_000_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20)
LETTER = _random.integers(1, 2**64 - 1, 256, np.uint64) | np.uint64(1)
PLACE = _random.integers(1, 2**64 - 1, 64, np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of `width` words in a row, A-Z in lower case; of the whole text if it is shorter."""
    raw = np.frombuffer(text.encode().lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[raw], [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    inside = np.flatnonzero(~SPACE[raw])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    nth = np.arange(len(inside)) - np.repeat(begins, sizes)
    powers = np.multiply.accumulate(np.full(sizes.max(), STEP, np.uint64))
    words = _mix(np.add.reduceat(LETTER[raw[inside]] * powers[nth], begins) + sizes.astype(np.uint64))
    n = max(1, len(words) - width + 1)
    total = np.full(n, min(width, len(words)), np.uint64)
    for k in range(min(width, len(words))):
        total = _mix(total + words[k:k + n] * PLACE[k % 64])
    return np.unique(total)


def combination_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one if their similarity is `percent` or more.

    Sets whose sizes are close enough to be similar fall into the same or neighbouring size
    classes, and each set gets keys for both classes it can meet others in.
    """
    share = percent / 100
    klass = int(math.log(len(tokens)) / math.log(1.0001 / share))
    keys = []
    for label in (klass, klass + 1):
        largest = (1.0001 / share) ** (label + 1)
        groups = 1 + SPARE_GROUPS + int(2 * largest * (1 - share) / (1 + share) + 1e-6)
        group = (_mix(tokens + np.uint64(label)) % np.uint64(groups)).astype(np.int64)
        sums = np.zeros(groups, np.uint64)
        np.add.at(sums, group, _mix(tokens ^ STEP))
        filled = np.bincount(group, minlength=groups) > 0
        used = np.arange(groups) if groups - filled.sum() > SPARE_GROUPS else np.flatnonzero(filled)
        keys.append(_mix(_mix(sums[used] + used.astype(np.uint64)) + np.uint64(label)))
    return np.concatenate(keys)


def _deal(classes: DataFrame, docs: DataFrame, width: int, percent: int, buckets: int) -> DataFrame:
    """Keys of all classes, packed into one row for each bucket and batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            keys = np.concatenate([k for _, k in held])
            nodes = np.repeat(np.array([n for n, _ in held], np.int64), [len(k) for _, k in held])
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            names, begins = np.unique(bucket[order], return_index=True)
            parts = np.split(order, begins[1:])
            return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                                               pa.array([nodes[p].tobytes() for p in parts], pa.binary())], ["bucket", "keys", "nodes"])

        held, size = [], 0
        for batch in batches:
            for node, text in zip(batch.column(0), batch.column(1)):
                keys = combination_keys(shingles(text.as_py(), width), percent)
                held.append((node.as_py(), keys))
                size += len(keys)
                if size > 1_000_000:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)
        held.clear()
        give_back_memory()

    return docs.join(classes.select("doc_id"), "doc_id").select("doc_id", "text").mapInArrow(run, "bucket int, keys binary, nodes binary")


def _lists(bucket: pa.Table) -> pa.Table:
    """Sort the keys of a bucket: all pairs of short lists, and the members of long ones."""
    keys = np.frombuffer(b"".join(bucket.column("keys").to_pylist()), np.uint64)
    nodes = np.frombuffer(b"".join(bucket.column("nodes").to_pylist()), np.int64)
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(begins, len(keys)))
    pairs = [np.empty((0, 2), np.int64)]
    for size in range(2, SHORT_LIST + 1):
        table = nodes[begins[sizes == size][:, None] + np.arange(size)]
        pairs += [table[:, [i, j]] for i in range(size) for j in range(i + 1, size)]
    pairs = np.unique(np.concatenate(pairs), axis=0)
    is_long = np.repeat(sizes > SHORT_LIST, sizes)
    a, b = np.concatenate([pairs[:, 0], nodes[is_long]]), np.concatenate([pairs[:, 1], np.full(is_long.sum(), -1)])
    key = np.concatenate([np.zeros(len(pairs), np.int64), keys[is_long].view(np.int64)])
    return pa.table({"a": a, "b": b, "key": key, "is_long": np.arange(len(a)) >= len(pairs)})


def sketch(tokens: np.ndarray) -> bytes:
    """The set's size, then one bit for each of about 2 to 4 times as many cells: whether the cell holds an odd number of tokens."""
    cells = max(64, 1 << (2 * len(tokens) - 1).bit_length())
    odd = np.bincount((_mix(tokens) & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return len(tokens).to_bytes(8, "little") + np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(left: bytes, right: bytes, percent: int) -> bool:
    """False only if the sketches differ in more cells than similar sets can differ in tokens."""
    total = int.from_bytes(left[:8], "little") + int.from_bytes(right[:8], "little")
    left, right = sorted((np.frombuffer(x, np.uint8, offset=8) for x in (left, right)), key=len)
    folded = np.bitwise_xor.reduce(right.reshape(-1, len(left)), axis=0)
    return int(np.bitwise_count(left ^ folded).sum()) * (100 + percent) <= total * (100 - percent)


def _near_in_lists(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) under one key that lie in different components and have near sketches.

    A list's documents are compared where their sketches lie, so only near pairs become rows.
    """
    def compare(listed: pa.Table) -> pa.Table:
        nodes, components = (listed.column(c).to_numpy() for c in ("node", "component"))
        raw = listed.column("sketch").to_pylist()
        sizes = np.array([int.from_bytes(r[:8], "little") for r in raw])
        least = min(map(len, raw)) - 8
        cells = np.stack([np.bitwise_xor.reduce(np.frombuffer(r, np.uint8, offset=8).reshape(-1, least), axis=0) for r in raw])
        out = [np.empty((0, 2), np.int64)]
        for k in range(len(nodes) - 1):
            other = k + 1 + np.flatnonzero(components[k + 1:] != components[k])
            apart = np.bitwise_count(cells[other] ^ cells[k]).sum(1, dtype=np.int64)
            near = other[apart * (100 + percent) <= (sizes[other] + sizes[k]) * (100 - percent)]
            out.append(np.column_stack([np.full(len(near), nodes[k]), nodes[near]]))
        a, b = np.concatenate(out).T
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    return members.groupBy("key").applyInArrow(compare, "a long, b long").distinct()


def is_similar(left: bytes, right: bytes, percent: int) -> bool:
    """Whether the Jaccard similarity of two whole sets is `percent` or more."""
    left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    either = len(np.union1d(left, right))
    return 100 * (len(left) + len(right) - either) >= percent * either


def _matching(pairs: DataFrame, sets: DataFrame, column: str, test: Callable[[bytes, bytes, int], bool], percent: int) -> DataFrame:
    """Pairs (a, b) that pass a test on a column of both sets."""
    held = pairs.join(sets.select(F.col("node").alias("a"), F.col(column).alias("left")), "a")
    held = held.join(sets.select(F.col("node").alias("b"), F.col(column).alias("right")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [test(a.as_py(), b.as_py(), percent) for a, b in zip(batch.column("left"), batch.column("right"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
        give_back_memory()

    return materialize(held.select("a", "b", "left", "right").mapInArrow(run, "a long, b long"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose whole sets are similar enough. Sketches settle most of the others before whole sets travel."""
    near = _matching(pairs.filter("a <> b").distinct(), sets, "sketch", may_be_similar, percent)
    return _matching(near, sets, "tokens", is_similar, percent)


def link_near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id: documents reachable over similar ones share the smallest doc_id.

    Texts without words, null ones included, have no shingles and are linked with nothing. Rows
    without a doc_id are left out. No partner is lost to long lists: their documents are compared
    until every pair under a common key is either verified or in one component.
    """
    def measure(texts: list[str]) -> dict[str, list]:
        sets = [shingles(t, width) for t in texts]
        return {"n_shingles": [len(s) for s in sets], "set_hash": [
            np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).view(np.int64).item() if len(s) else None for s in sets]}

    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    sizes = materialize(map_texts(docs, "n_shingles long, set_hash long", measure))
    classes = materialize(sizes.filter("set_hash is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")))
    total = classes.agg(F.sum("n")).head()[0] or 0
    spark = docs.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total * 0.5 / KEYS_PER_BUCKET))
    found = materialize(_deal(classes, docs, width, percent, buckets).groupBy("bucket").applyInArrow(
        _lists, "a long, b long, key long, is_long boolean"))
    pairs = found.filter("not is_long").select("a", "b")
    members = found.filter("is_long").select("key", F.col("a").alias("node")).distinct()
    pivots = members.groupBy("key").agg(F.min("node").alias("b"))
    stars = members.join(pivots, "key").select(F.col("node").alias("a"), "b")

    involved = members.select("node").union(pairs.select("a")).union(pairs.select("b")).distinct()
    sets = docs.join(involved.select(F.col("node").alias("doc_id")), "doc_id")

    def keep(texts: list[str]) -> dict[str, list]:
        tokens = [shingles(t, width) for t in texts]
        return {"tokens": [t.tobytes() for t in tokens], "sketch": [sketch(t) for t in tokens]}

    sets = materialize(map_texts(sets, "tokens binary, sketch binary", keep).withColumnRenamed("doc_id", "node"))
    links = _verified(pairs.union(stars), sets, percent)
    known = connected_components(links)
    placed = members.join(known, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y").select("key")
    placed = placed.join(mixed, "key").join(sets.select("node", "sketch"), "node").select("key", "node", "component", "sketch")
    rest = _matching(materialize(_near_in_lists(placed, percent)), sets, "tokens", is_similar, percent)
    components = connected_components(links.union(rest))
    names = classes.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "set_hash", F.coalesce("component", "doc_id").alias("component_id"))
    return sizes.join(names, "set_hash", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all documents that share 85 percent of their four-word shingles."""
    return link_near_copies(read_table(spark, tables_dir, "documents"), width=4, percent=85)
