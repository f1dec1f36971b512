"""Deal documents over the shards of a storage tree by weighted hash draws.

The tree has regions, racks in them and shards in those. At each level every child draws a number
from a hash of its name and the document's key, stretched by its weight, and the best draw wins.
A document therefore finds its shard from the tree alone, without any list of places, and when
weights change, only documents drawn into or out of a changed subtree move.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.session import materialize
from botsieve.sources.tables import read_table

SHARDS = 8
SHARDS_IN_RACK, RACKS_IN_REGION = 2, 2
#: Documents numbered in one task, about.
NUMBERED_TOGETHER = 100_000


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(shards: int) -> list[Shard]:
    """Shards of equal weight, two in a rack and two racks in a region."""
    racks = [k // SHARDS_IN_RACK for k in range(shards)]
    return [Shard(f"region-{rack // RACKS_IN_REGION}", f"rack-{rack}", k) for k, rack in enumerate(racks)]


def with_new_region(tree: list[Shard]) -> list[Shard]:
    """One more shard, in a region of its own. It takes documents from all others; no document moves between those."""
    number = max((s.shard for s in tree), default=-1) + 1
    weight = sum(s.weight for s in tree) / len(tree) if tree else 1.0
    return [*tree, Shard(f"region-of-{number}", f"rack-of-{number}", number, weight)]


def _children(tree: list[Shard]) -> Column:
    """Map from the path of each inner node to the paths and weights of its children."""
    weights: dict[str, dict[str, float]] = {}
    for s in tree:
        if s.weight > 0:
            path = ""
            for name in (s.region, s.rack, str(s.shard)):
                below = f"{path}/{name}"
                node = weights.setdefault(path, {})
                node[below] = node.get(below, 0) + s.weight
                path = below
    if not weights:
        raise ValueError("no shard has a positive weight")
    return F.create_map(*(part for path, nodes in weights.items() for part in (F.lit(path), F.array(*(
        F.struct(F.lit(below).alias("path"), F.lit(float(weight)).alias("weight")) for below, weight in nodes.items())))))


def _drawn(children: Column, key: Column) -> Column:
    """The child with the best draw: an exponential time at the rate of its weight, the earliest wins."""
    def draw(node: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(node["path"], key), 11) + 0.5) / F.lit(float(2**53))
        return F.struct((-F.log(chance) / node["weight"]).alias("time"), node["path"].alias("path"))

    return F.array_min(F.transform(children, draw))["path"]


def shard_path(key: Column, tree: list[Shard]) -> Column:
    """/region/rack/shard of a key. The key and the tree alone decide; null keys share one place."""
    path, children = F.lit(""), _children(tree)
    for _ in range(3):
        path = _drawn(F.element_at(children, path), key)
    return path


def shard_of(key: Column, tree: list[Shard]) -> Column:
    return F.substring_index(shard_path(key, tree), "/", -1).cast("int")


def number_slots(placed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add `slot`, which numbers the rows of each `shard` from 0 without gaps.

    Rows are numbered in groups of bounded size, which then start after each other, so no shard has to
    fit one task. `placed` is read more than once and must not change between reads.
    """
    groups = math.ceil(placed.count() / NUMBERED_TOGETHER) or 1
    grouped = placed.withColumn("_group", F.pmod(F.xxhash64(*placed.columns), F.lit(groups)))
    sizes = grouped.groupBy("shard", "_group").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_group").orderBy(key))
    return grouped.join(starts, ["shard", "_group"]).select(*placed.columns, (F.col("_start") + within - 1).alias("slot"))


def place_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard]) -> DataFrame:
    """doc_id, size, text_crc32, shard, slot, grown_shard for every document.

    `size` is the text's bytes in UTF-8 plus one, `grown_shard` the shard after the tree has grown.
    Null texts count as empty. Repeated rows are placed in the same shard, each in a slot of its own;
    so are all rows without a doc_id. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(F.col("doc_id"), tree).alias("shard"),
                         shard_of(F.col("doc_id"), grown).alias("grown_shard"))
    return number_slots(materialize(placed))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents on eight shards, and show where they would be with one more."""
    tree = even_tree(SHARDS)
    placed = place_documents(read_table(spark, tables_dir, "documents"), tree, with_new_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
