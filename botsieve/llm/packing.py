"""Pack documents into as few fixed-size training sequences as possible.

Only the number of pieces of each length matters for how full sequences get, and there are at
most as many lengths as a sequence has tokens. So the search runs on that small histogram, and
its plan ("so many sequences hold lengths a, b and c") is dealt out to all pieces in parallel.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.llm import bpe
from botsieve.llm.frames import map_texts
from botsieve.llm.tokens import default_vocabulary
from botsieve.session import materialize
from botsieve.sources.tables import read_table

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: Search steps of the branch and bound. When they are used up, the best complete plan so far holds.
SEARCH_STEPS = 30_000
#: Alternatives for a sequence that the search tries before it tries all.
BRANCHES = 4
#: Pieces that one task numbers at a time, about.
PIECES_PER_SLOT = 50_000


@lru_cache(maxsize=2)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    pairs = bpe.load(vocabulary)
    special = set(pairs.special.values())
    return tiktoken.Encoding("documents", pat_str=bpe.WORDS.pattern, special_tokens=pairs.special,
                             mergeable_ranks={t: i for i, t in enumerate(pairs.text) if i not in special})


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most `capacity` tokens: doc_id, piece, start, length, ids_crc32, and the packed ids if asked for.

    Each document's ids end with END_OF_DOCUMENT, so an empty or null text is one piece of one
    token. Only longer documents are cut; all their pieces but the first are full.
    """
    def compute(texts: list[str]) -> dict[str, list]:
        encoding, out = _encoding(vocabulary), []
        for text in texts:
            ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
            first = len(ids) % capacity or capacity
            cuts = [0, *range(first, len(ids) + 1, capacity)]
            parts = [(k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            out.append([(k, a, n, zlib.crc32(raw)) + ((raw,) if keep_ids else ()) for k, a, n, raw in parts])
        names = ["piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
        return {"pieces": [[dict(zip(names, p)) for p in parts] for parts in out]}

    fields = "piece: int, start: long, length: long, ids_crc32: long" + ", ids: binary" * keep_ids
    return map_texts(docs, f"pieces array<struct<{fields}>>", compute).select("doc_id", F.inline("pieces"))


def _fillings(counts: np.ndarray, largest: int, room: int) -> list[dict[int, int]]:
    """Undominated ways to fill the room beside the largest piece, least waste first, as pieces of each length.

    Each way starts with another length and goes on with the longest that still fits, until no
    piece that is left does. A single piece that fills the room exactly dominates all others.
    """
    if room <= 0:
        return [{}]
    have = counts.copy()
    have[largest] -= 1
    if have[room] > 0:
        return [{room: 1}]
    first = np.flatnonzero(have[: room + 1] > 0)[::-1]
    if not len(first):
        return [{}]
    fit = np.maximum.accumulate(np.where(have > 0, np.arange(len(have)), 0))
    chosen, times, left, longest = [first], [np.ones_like(first)], room - first, np.full_like(first, room)
    while (nxt := fit[np.minimum(left, longest)]).any():
        n = np.minimum(left // np.maximum(nxt, 1), have[nxt] - (nxt == first))
        chosen.append(nxt)
        times.append(n)
        left, longest = left - n * nxt, np.maximum(nxt - 1, 0)
    lengths, numbers = np.stack(chosen), np.stack(times)
    out: list[dict[int, int]] = []
    seen_waste = set()
    for k in np.lexsort((numbers.sum(axis=0), left)).tolist():
        if int(left[k]) not in seen_waste:
            way: dict[int, int] = Counter()
            for length, n in zip(lengths[:, k].tolist(), numbers[:, k].tolist()):
                if n:
                    way[length] += n
            out.append(way)
            seen_waste.add(int(left[k]))
        if len(out) == BRANCHES:
            break
    return out


def _every_filling(have: np.ndarray, room: int, longest: int) -> Iterator[dict[int, int]]:
    """One after another, all ways to fill the room with pieces up to a length until no shorter one fits."""
    lengths = np.flatnonzero(have[: min(room, longest) + 1] > 0)[::-1].tolist()
    if not lengths:
        yield {}
    for length in lengths:
        for n in range(min(room // length, int(have[length])), 0, -1):
            for rest in _every_filling(have, room - n * length, length - 1):
                yield {length: n, **rest}


def _next_sequences(counts: np.ndarray, capacity: int, every: bool) -> Iterator[tuple[int, dict[int, int]]]:
    """Sequences around the largest piece and how often to use each: as often as the pieces allow, or also once."""
    largest = int(np.flatnonzero(counts)[-1])
    have = counts.copy()
    have[largest] -= 1
    room = capacity - largest
    for way in _every_filling(have, room, room) if every else _fillings(counts, largest, room):
        pieces = Counter({largest: 1}) + Counter(way)
        times = min(int(counts[x]) // n for x, n in pieces.items())
        yield times, pieces
        if every and times > 1:
            yield 1, pieces


def _branches(counts: np.ndarray, used: int, trail: tuple | None, capacity: int, every: bool) -> Iterator[tuple]:
    """Pieces left, sequences used and the plan so far after each choice of the next sequences."""
    for times, pieces in _next_sequences(counts, capacity, every):
        rest = counts.copy()
        for length, n in pieces.items():
            rest[length] -= times * n
        yield rest, used + times, (trail, times, pieces)


def best_fit(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Best fit decreasing: each piece, longest first, goes to the fullest sequence that still takes it.

    Equal sequences are filled together, so the work grows with the number of lengths, not of pieces.
    """
    by_room: dict[int, list[tuple[int, dict[int, int]]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = min((r for r, open_ones in by_room.items() if r >= length and open_ones), default=capacity)
            times, pieces = by_room[room].pop() if by_room.get(room) else (left, {})
            n = min(room // length, left)
            filled = min(times, left // n)
            if pieces and times > filled:
                by_room[room].append((times - filled, pieces))
            by_room.setdefault(room - n * length, []).append((filled, {**pieces, length: n}))
            left -= filled * n
    return [each for sequences in by_room.values() for each in sequences]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """How often to use which combination (pieces of each length), so that few sequences are needed.

    Bin completion: take the largest remaining length, branch over the fillings around it, and
    give up a branch whose sequences so far plus the tokens left cannot beat the best complete
    plan. The plan to beat at the start is that of best fit. The search tries a few good fillings
    first, then every one, each with SEARCH_STEPS of its own; a plan is the best there is unless
    the second search uses them up.
    """
    start = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        start[length] = n
    weights = np.arange(capacity + 1)
    least = -(-int(start @ weights) // capacity)
    best, plan = 0, None
    for times, pieces in best_fit({k: n for k, n in histogram.items() if n}, capacity):
        best, plan = best + times, (plan, times, pieces)
    for every in (False, True):
        stack, steps = [iter([(start, 0, None)])], 0
        while stack and steps < SEARCH_STEPS and best > least:
            if (node := next(stack[-1], None)) is None:
                stack.pop()
                continue
            counts, used, trail = node
            steps += 1
            if not counts.any():
                if used < best:
                    best, plan = used, trail
            elif used + -(-int(counts @ weights) // capacity) < best:
                stack.append(_branches(counts, used, trail, capacity, every))
    out = []
    while plan is not None:
        plan, times, pieces = plan
        out.append((times, pieces))
    return out[::-1]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces, so that sequences of `capacity` tokens hold all of them without gaps.

    The histogram has at most `capacity` rows, and the plan at most a few for each length; only
    these pass through the driver. Pieces get their number within their length in slots, so a
    length that many pieces share is spread over many tasks. `pieces` is read several times.
    """
    total = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = 1 + sum(total.values()) // PIECES_PER_SLOT
    begins: dict[int, int] = Counter()
    sequence, plan = 0, []
    for times, lengths in plan_sequences(total, capacity):
        offset = 0
        for length, n in lengths.items():
            plan.append((length, begins[length], n, sequence, offset))
            begins[length] += times * n
            offset += n * length
        sequence += times
    table = np.array(sorted(plan) or [(0, 0, 1, 0, 0)], np.int64)

    slot = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slots))
    numbered = pieces.withColumn("_slot", slot).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("length", "_slot").orderBy("doc_id", "piece", "ids_crc32")) - 1)
    before = Window.partitionBy("length").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins_at = pieces.groupBy("length", slot.alias("_slot")).agg(F.count("*").alias("_n")).select(
        "length", "_slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = numbered.join(begins_at, ["length", "_slot"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        keys = (table[:, 0] << 44) | table[:, 1]
        row = table[np.searchsorted(keys, (length.to_numpy() << 44) | rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + nth // row[:, 2],
                             "offset": row[:, 4] + nth % row[:, 2] * row[:, 0]})

    placed = numbered.withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Cut and pack whole documents: one row for each piece, with the sequence and the offset it goes to."""
    return pack(materialize(cut_documents(docs, vocabulary, capacity, keep_ids)), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_vocabulary())
