"""Operator input helpers: deduplicate documents by id and split partitions into size-bounded blocks."""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.llm.arrays import is_run_start
from quotesieve.llm.tasks import get_shuffle_partitions
from quotesieve.operators.joins import broadcast_if_small

# A task's working arrays use about 30 times as much memory as the block of text being processed.
BLOCK_BYTES = 3 << 20
_MIN_BLOCK_BYTES = 256 << 10
# Added to each row's text size so that blocks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 32


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content`` for each key.

    Ties are broken by the JSON representation of the other columns, so the result does not depend on row order.
    Duplicates are rare and checking for them reads only the key column, so content is shuffled only if any exist.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    tiebreaker = F.to_json(F.struct(*map(column, rows.drop(content).columns)))
    max_row = F.max_by(
        F.struct(*map(column, rows.columns)), F.struct(content, tiebreaker)
    )
    return rows.groupBy(key).agg(max_row.alias("best")).select("best.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with one row per id and no nulls."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return deduplicate_by_key(texts)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` is not in ``excluded_df``, preserving all columns."""
    excluded_ids = broadcast_if_small(excluded_df.select("doc_id"), excluded_df.count())
    return (
        deduplicate_by_key(docs)
        .join(excluded_ids, "doc_id", "left_anti")
        .select(*map(column, docs.columns))
    )


def corpus_bytes(texts: DataFrame) -> int:
    """Return the corpus size in bytes, including the per-row overhead counted by :func:`iter_blocks`."""
    return (
        texts.agg(
            F.sum(F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


class BlockPlan(NamedTuple):
    """A plan for splitting a corpus into approximately ``count`` blocks of ``n_bytes`` each."""

    n_bytes: int
    count: int


def plan_blocks(texts: DataFrame, max_bytes: int = BLOCK_BYTES) -> BlockPlan:
    """Choose a block size that fits in task memory, reducing it if shuffle partitions would otherwise be idle."""
    total_bytes = corpus_bytes(texts)
    bytes_per_partition = total_bytes // get_shuffle_partitions(texts)
    n_bytes = min(max(bytes_per_partition, _MIN_BLOCK_BYTES), max_bytes)
    return BlockPlan(n_bytes, max(1, math.ceil(total_bytes / n_bytes)))


def iter_blocks(batches: Iterable[pa.RecordBatch], n_bytes: int) -> Iterator[pa.Table]:
    """Yield a partition's rows in order, as tables with at most ``n_bytes`` of ``text`` excluding the last row."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_read = 0
        for batch in batches:
            sizes = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
                + _ROW_OVERHEAD_BYTES
            )
            block_ids = (bytes_read + np.cumsum(sizes) - sizes) // n_bytes
            bytes_read += sizes.sum()
            starts = np.flatnonzero(is_run_start(block_ids))
            for start, size in zip(
                starts, np.diff(starts, append=len(block_ids)), strict=True
            ):
                yield block_ids[start], batch.slice(start, size)

    for _, slices in groupby(iter_block_slices(), itemgetter(0)):
        yield pa.Table.from_batches(map(itemgetter(1), slices))
