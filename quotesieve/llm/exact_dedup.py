"""Collision-free exact deduplication by rank doubling (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer rank (the ``name``
column). Adjacent ranks are paired and the pairs ranked in the same way, halving each document at every level until a
single rank remains. Two texts are equal if and only if they finish at the same level with the same rank.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotesieve.llm.corpus import select_texts, exclude_documents
from quotesieve.llm.steps import Materializer, materialize_table, working_tables
from quotesieve.llm.tasks import make_table_factory
from quotesieve.operators.joins import lookup_join
from quotesieve.schemas import BINARY, INT, LONG, STRING, record

# A row holds the rank of either the item at ``position`` among a document's ``width`` items, or a key at a partition
# boundary (``edge``). A document's first block may also carry the ``digest`` of its full text.
_RANKED_SCHEMA = record(
    doc_id=LONG, position=INT, width=INT, digest=STRING, name=LONG, edge=BINARY
)
_make_ranked_table = make_table_factory(_RANKED_SCHEMA)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips lone spaces, which need no change."""
    return F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def exact_copies(
    docs: DataFrame,
    normalize: Callable[[Column], Column] | None = collapse_whitespace,
    block_bytes: int = 1024,
    digest: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` per document, keeping the smallest id in each duplicate group.

    Full texts are compared after ``normalize``, and a null text equals an empty one. Rows with a null id are dropped,
    rows are deduplicated by id, other columns are ignored, and empty input returns no rows.

    ``digest`` maps the compared bytes to a string, which is returned in an extra ``digest`` column. It is computed
    while splitting the blocks, to avoid normalising the corpus twice, and does not affect which texts are duplicates.
    """
    text = normalize(F.col("text")) if normalize else F.col("text")
    n_blocks = F.greatest(F.ceil(F.length("data") / block_bytes), F.lit(1)).cast("int")
    blocks = (
        select_texts(docs)
        .select("doc_id", text.cast("binary").alias("data"))
        .withColumn("width", n_blocks)
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .withColumn(
            "key", F.substring("data", F.col("position") * block_bytes + 1, block_bytes)
        )
        .withColumn(
            "digest",
            (
                F.when(F.col("position") == 0, digest(F.col("data")))
                if digest
                else _null_digest()
            ),
        )
    )
    with working_tables(docs.sparkSession, "block-names") as materialize:
        levels = [_rank_by_sorting(blocks, materialize)]
        while not (unfinished := levels[-1].filter("width > 1")).isEmpty():
            levels.append(
                _rank_by_sorting(_pair_adjacent_ranks(unfinished), materialize)
            )
        tagged_levels = (
            ranked.withColumn("level", F.lit(level))
            for level, ranked in enumerate(levels)
        )
        final_ranks = (
            reduce(DataFrame.union, tagged_levels)
            .filter("width = 1")
            .select("doc_id", "level", "name")
        )
        groups = final_ranks.groupBy("level", "name").agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        result = lookup_join(final_ranks, groups, ["level", "name"], "inner")
        result = result.selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
        )
        if digest:
            result = result.join(
                levels[0]
                .filter("position = 0")
                .select("doc_id", "digest")
                .hint("merge"),
                "doc_id",
            )
        return materialize_table(result, "exact-copies")


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Drop the duplicates found by :func:`exact_copies`, preserving all columns."""
    return exclude_documents(docs, exact_copies(docs, **options).filter("NOT kept"))


def _null_digest() -> Column:
    return F.lit(None).cast(STRING)


def _pair_adjacent_ranks(ranked: DataFrame) -> DataFrame:
    """Concatenate each pair of adjacent ranks into a key for the next level. An odd trailing rank stays unpaired."""
    pair_ranks = [
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    ]
    group_cols = F.shiftright("position", 1).alias("position"), F.shiftright(
        F.col("width") + 1, 1
    ).alias("width")
    pairs = ranked.groupBy("doc_id", *group_cols).agg(
        F.concat_ws(",", *pair_ranks).cast("binary").alias("key")
    )
    return pairs.withColumn("digest", _null_digest())


def _place(key: Column) -> Column:
    """Hash a key for sorting. Spark samples sort keys to choose range bounds, and full blocks would be too large."""
    return F.xxhash64(key)


def _rank_by_sorting(items: DataFrame, materialize: Materializer) -> DataFrame:
    """Replace each item's ``key`` with its rank (``name``): the row id of the key's first occurrence in sorted order.

    To handle skew, range partitioning also uses document and position, so a key with a third of all items spans a
    third of the partitions. Each partition ranks the key independently and emits the keys with its first and last
    hash, whose ranks are then reconciled across partitions.
    """
    hashed = items.select(
        "doc_id",
        "position",
        "width",
        "digest",
        "key",
        _place(F.col("key")).alias("place"),
    )
    ordered = hashed.repartitionByRange(
        "place", "doc_id", "position"
    ).sortWithinPartitions("place", "key")
    ranked = materialize(
        ordered.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            _rank_sorted_runs, _RANKED_SCHEMA
        )
    )
    min_rank = F.min("name").over(Window.partitionBy("edge"))
    # Small enough to broadcast: only the keys of two hash values per sort partition.
    rank_mapping = ranked.filter("edge IS NOT NULL").select(
        "name", min_rank.alias("first_name")
    )
    remapped = ranked.filter("edge IS NULL").join(
        F.broadcast(rank_mapping), "name", "left"
    )
    return remapped.select(
        "doc_id",
        "position",
        "width",
        "digest",
        F.coalesce("first_name", "name").alias("name"),
    )


def _rank_sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_hash, last_rank, last_key, boundaries = None, 0, None, []
    for batch in filter(len, batches):
        *item_cols, keys, hashes, row_ids = batch.columns
        is_new = np.append(
            keys[0].as_py() != last_key, pc.not_equal(keys[1:], keys[:-1])
        )
        ranks, hashes = (
            np.maximum.accumulate(np.where(is_new, row_ids, last_rank)),
            hashes.to_numpy(),
        )
        yield from _make_ranked_table(
            *item_cols, ranks, pa.nulls(len(ranks), pa.binary())
        ).to_batches()

        first_hash = hashes[0] if last_key is None else first_hash
        last_rank = ranks[-1]
        last_key = keys[-1].as_py()
        boundary_hashes = [first_hash, hashes[-1]]
        boundaries = [
            boundary for boundary in boundaries if boundary[0] in boundary_hashes
        ]
        boundaries += [
            (hashes[i], ranks[i], keys[i].as_py())
            for i in np.flatnonzero(is_new & np.isin(hashes, boundary_hashes))
        ]
    for _, rank, key in boundaries:
        yield from _make_ranked_table(
            [None], [None], [None], [None], [rank], [key]
        ).to_batches()
