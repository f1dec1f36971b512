"""Helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows that Python code holds at a time; long texts make memory grow with this number.
ROWS_AT_A_TIME = 256
#: Items whose running totals are built up one by one, before such blocks are put together.
BLOCK_ITEMS = 128


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What `use` makes of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of numbers by an associative operation, such as sum or maximum.

    An array that grows item by item is copied at each step, so totals are built up in short
    blocks, and each block then takes over the total before it.
    """
    def add(totals: Column, value: Column) -> Column:
        return F.array_append(totals, F.when(F.size(totals) > 0, combine(F.try_element_at(totals, F.lit(-1)), value)).otherwise(value))

    def total(items: Column) -> Column:
        return F.aggregate(items, F.array().cast("array<int>"), add)

    def in_blocks(values: Column) -> Column:
        begins = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK_ITEMS))
        return once(F.transform(begins, lambda b: total(F.slice(values, b, F.lit(BLOCK_ITEMS)))), put_together)

    def put_together(blocks: Column) -> Column:
        before = total(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return once(before, lambda before: F.flatten(F.transform(blocks, lambda block, k: F.when(k == 0, block).otherwise(
            F.transform(block, lambda x: combine(F.get(before, k - 1), x))))))

    return once(values, lambda v: F.when(F.size(v) > 0, in_blocks(v)).otherwise(F.array().cast("array<int>")))


def give_back_memory() -> None:
    """Return what this Python process has freed to the machine. The process lives on for other stages."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):  # of the GNU library only
        library.malloc_trim(0)


def map_columns(frame: DataFrame, columns: list[str], keep: list[str], made: str,
                compute: Callable[..., dict[str, list]]) -> DataFrame:
    """Compute new columns from whole column values, a bounded number of rows at a time.

    `compute` gets one list for each of `columns` and returns a dict of lists, one for each
    column that the schema text `made` names. The columns of `keep` pass through unchanged.
    """
    frame = frame.select(*dict.fromkeys([*keep, *columns]))
    schema = StructType([frame.schema[c] for c in keep] + StructType.fromDDL(made).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_A_TIME):
                batch = whole.slice(at, ROWS_AT_A_TIME)
                new = compute(*(batch.column(c).to_pylist() for c in columns))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(f.name).cast(f.type) if f.name in keep else pa.array(new[f.name], f.type) for f in arrow],
                    schema=arrow)
                del batch, new
            del whole
        give_back_memory()

    return frame.mapInArrow(run, schema)


def map_texts(docs: DataFrame, made: str, compute: Callable[[list[str]], dict[str, list]]) -> DataFrame:
    """doc_id and new columns computed from each whole text; a null text counts as empty."""
    return map_columns(docs, ["text"], ["doc_id"], made, lambda texts: compute([t or "" for t in texts]))
