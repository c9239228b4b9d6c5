"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Input rows have an integer ``vec_id`` and an array ``embedding``. Vectors that are null, empty or all zero, or have a
null or non-finite component, are excluded. Rows with a null id are dropped, and duplicate ids keep the greatest vector
in sort order. Only vectors of the same dimension are compared, and pairs whose inner product overflows a double are
omitted. Other columns are ignored, and empty input returns no rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.llm.arrays import compress, decompress, may_overflow
from quotesieve.llm.corpus import deduplicate_by_key
from quotesieve.llm.ranking import top_k_per_query
from quotesieve.llm.regions import group_by_dimension, find_centres, assign_regions
from quotesieve.llm.steps import Materializer, materialize_table, working_tables
from quotesieve.llm.tasks import sent_to_tasks, make_table_factory
from quotesieve.llm.vantage_tree import VantageTree
from quotesieve.operators.joins import broadcast_if_small
from quotesieve.schemas import BINARY, DOUBLE, INT, LONG, record

# A shard is one ``part`` of a region. ``centre`` is its centroid, and ``lot`` is a uniform hash in [0, 1).
INDEX_SCHEMA = record(
    n_dims=INT, region=INT, part=INT, centre=BINARY, tree=BINARY, lot=DOUBLE
)
_SHARD_KEY = ["n_dims", "region", "part"]
_HITS_SCHEMA = record(query_id=LONG, vec_id=LONG, score=DOUBLE)
# Per-vector overhead for the id and search bookkeeping, measured in vector components.
_ROW_OVERHEAD_COMPONENTS = 64
_MAX_REGIONS = 1024
# Each search round covers this many times as many shards as the previous one.
_GROWTH_FACTOR = 16


class Effort(NamedTuple):
    """Accumulators for per-query shard visits and vector comparisons. Retried tasks are counted again."""

    n_visits: Accumulator
    n_compared: Accumulator

    @classmethod
    def new(cls, spark: SparkSession) -> "Effort":
        return cls(spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0))


def build_index(
    vectors: DataFrame,
    shard_components: int = 1 << 21,
    sample_components: int = 1 << 20,
) -> DataFrame:
    """Build and materialize an index with one tree per shard of about ``shard_components`` vector components.

    Each vector is assigned to one shard in the region of its nearest centroid. Centroids are fitted on a sample of
    about ``sample_components`` components, which affects search speed but not exact results. Oversized regions are
    hash-partitioned by id, so duplicate vectors don't cause skew.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    n_components = valid_vectors.agg(_total_components()).first()[0] or 1
    sample = (
        valid_vectors.filter(_uniform_hash("vec_id") < sample_components / n_components)
        .toArrow()
        .sort_by("vec_id")
    )
    regions_per_row = min(
        math.ceil(n_components / shard_components), _MAX_REGIONS
    ) / max(len(sample), 1)
    centroids = {
        n: find_centres(matrix, round(len(matrix) * regions_per_row))
        for n, (_, matrix) in group_by_dimension(sample).items()
    }
    shard_schema = record(*INDEX_SCHEMA[:-1])

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        ((_, matrix),) = group_by_dimension(shard).values()
        tree = VantageTree.build(shard["vec_id"].to_numpy(), matrix)
        binary_columns = [(tree.vectors / len(matrix)).sum(axis=0).tobytes()], [
            compress(array.ravel() for array in tree)
        ]
        return make_table_factory(shard_schema)(
            *(shard[name][:1] for name in _SHARD_KEY), *binary_columns
        )

    def find_region(embeddings: pa.Array) -> pa.Array:
        return assign_regions(embeddings, centroids)

    with working_tables(vectors.sparkSession, "regions") as materialize:
        with_region = valid_vectors.withColumn(
            "region", F.arrow_udf(find_region, INT).asNondeterministic()("embedding")
        )
        shard_counts = materialize(
            with_region.groupBy("n_dims", "region").agg(
                F.ceil(_total_components() / shard_components).alias("n_parts")
            )
        )
        with_counts = with_region.join(
            broadcast_if_small(shard_counts, shard_counts.count()),
            ["n_dims", "region"],
            "left",
        )
        sharded = with_counts.withColumn(
            "part",
            F.pmod(F.hash("vec_id"), F.coalesce("n_parts", F.lit(1))).cast("int"),
        )
        trees = (
            sharded.groupBy(*_SHARD_KEY)
            .applyInArrow(build_shard_tree, shard_schema)
            .withColumn("lot", _uniform_hash(*_SHARD_KEY))
        )
        # Write one tree per file, or the Parquet writer would buffer 100 trees before its first size check.
        return materialize_table(trees, "vantage-trees", maxRecordsPerFile=1)


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    factor: float = 1.0,
    block_components: int = 1 << 22,
    effort: Effort | None = None,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` inner products, excluding its own id.

    Ranks start at 1, ties are broken by the smaller ``vec_id``, and scores are exact in double precision.

    Trees are never shuffled. Queries are broadcast in blocks of about ``block_components`` components. Each query
    first searches its home region, whose centroid scores highest, and then the remaining shards in rounds of
    increasing size. Its current k-th score is the threshold for pruning shards and tree nodes, and lower-scoring hits
    are dropped before the shuffle. Unclustered vectors allow little pruning, so the cost approaches a full scan.

    The search is exact unless ``factor`` exceeds 1, which makes tree pruning approximate. No such value is safe for
    all data: when vector norms vary, most neighbours can be missed. Measure :func:`recall` before using one.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")
    spark = index.sparkSession
    valid_queries = _filter_valid_vectors(queries)
    settings = _SearchSettings(k, factor, effort or Effort.new(spark))
    n_shards = index.count()
    n_blocks = math.ceil(
        (valid_queries.agg(_total_components() + 2 * k * F.count("*")).first()[0] or 1)
        / block_components
    )
    with working_tables(spark, "neighbours") as materialize:
        partitioned = materialize(
            valid_queries.withColumn(
                "block", F.pmod(F.xxhash64("vec_id"), n_blocks)
            ).repartition(n_blocks, "block")
        )
        blocks = (
            partitioned.filter(F.col("block") == block_id).toArrow()
            for block_id in range(n_blocks)
        )
        results = [
            _search_block(index, n_shards, block, settings, materialize)
            for block in blocks
        ]
        return materialize_table(reduce(DataFrame.union, results), "neighbours")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if there are none. Use to tune ``factor``."""
    hits = exact.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    n_hits, n_expected = hits.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id, drop invalid vectors and add each vector's dimension as ``n_dims``."""
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    # Spark sorts NaN above infinity, so the upper bound check also rejects NaN.
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    is_valid = (
        has_no_nulls
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )
    return (
        deduplicate_by_key(typed, "vec_id", "embedding")
        .filter(is_valid)
        .withColumn("n_dims", F.size("embedding"))
    )


def _total_components() -> Column:
    return F.sum(F.col("n_dims") + _ROW_OVERHEAD_COMPONENTS)


def _uniform_hash(*cols: str) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(2**32)) / 2**32


class _SearchSettings(NamedTuple):
    k: int
    factor: float
    effort: Effort


class _QueryBatch(NamedTuple):
    """Queries of one dimension, sorted by id, with their home regions and current k-th scores (``floors``)."""

    ids: np.ndarray
    vectors: np.ndarray
    homes: np.ndarray
    floors: np.ndarray


@may_overflow
def _assign_home_regions(block: pa.Table, index: DataFrame) -> dict[int, _QueryBatch]:
    block = block.sort_by("vec_id")
    queries_by_dim = {}
    vectors_by_dim = group_by_dimension(block)
    # Collects one row per region: at most about ``_MAX_REGIONS`` in total, plus one per distinct dimension.
    regions = sorted(
        index.filter((F.col("part") == 0) & F.col("n_dims").isin(*vectors_by_dim))
        .drop("tree")
        .collect()
    )
    for n_dims, (row_indices, vectors) in vectors_by_dim.items():
        dim_regions = [
            (row.region, np.frombuffer(row.centre))
            for row in regions
            if row.n_dims == n_dims
        ]
        region_ids, centroids = map(
            np.array, zip(*dim_regions or [(-1, np.zeros(n_dims))], strict=True)
        )
        home_indices = np.concatenate(
            [
                (chunk @ centroids.T).argmax(axis=1)
                for chunk in np.array_split(vectors, len(centroids))
            ]
        )
        ids = block["vec_id"].to_numpy()[row_indices]
        queries_by_dim[n_dims] = _QueryBatch(
            ids, vectors, region_ids[home_indices], np.full(len(ids), -np.inf)
        )
    return queries_by_dim


def _search_block(
    index: DataFrame,
    n_shards: int,
    block: pa.Table,
    settings: _SearchSettings,
    materialize: Materializer,
) -> DataFrame:
    queries_by_dim = _assign_home_regions(block, index)

    def update_top_k(top_k: DataFrame | None, shard_filter: Column) -> DataFrame:
        with sent_to_tasks(index.sparkSession, queries_by_dim) as fetch:
            hits = index.filter(shard_filter).mapInArrow(
                partial(_search_shards, fetch, settings, top_k is None), _HITS_SCHEMA
            )
            candidates = hits if top_k is None else hits.union(top_k.drop("rank"))
            return materialize(
                top_k_per_query(candidates, "query_id", "vec_id", settings.k, n_shards)
            )

    top_k, start, end = update_top_k(None, F.col("part") == 0), 0, _GROWTH_FACTOR
    while start < n_shards:
        kth_hits = top_k.filter(F.col("rank") == settings.k).toArrow()
        for queries in queries_by_dim.values():
            _, query_indices, hit_indices = np.intersect1d(
                queries.ids, kth_hits["query_id"].to_numpy(), return_indices=True
            )
            queries.floors[query_indices] = kth_hits["score"].to_numpy()[hit_indices]
        top_k = update_top_k(
            top_k, (F.col("lot") >= start / n_shards) & (F.col("lot") < end / n_shards)
        )
        start, end = end, end * _GROWTH_FACTOR
    return top_k


def _search_shards(
    fetch: Callable[[], dict[int, _QueryBatch]],
    settings: _SearchSettings,
    at_home: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search each shard for its home queries if ``at_home``, otherwise for the other queries that can't prune it."""
    queries_by_dim = fetch()
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        n_dims, region, part = (shard[name].as_py() for name in _SHARD_KEY)
        if (queries := queries_by_dim.get(n_dims)) is None:
            continue
        ids, vectors, vantage_points, shells = decompress(shard["tree"].as_buffer())
        tree = VantageTree(
            ids,
            vectors.reshape(-1, n_dims),
            vantage_points.reshape(-1, n_dims + 1),
            shells.reshape(-1, 2),
        )
        is_eligible = ((queries.homes == region) & (part == 0)) == at_home
        selected = np.flatnonzero(
            is_eligible & tree.may_reach(queries.vectors, queries.floors)
        )
        if len(selected):
            query_ids, query_vectors, _, thresholds = (
                values[selected] for values in queries
            )
            top_k = tree.search(
                query_ids,
                query_vectors,
                min(settings.k, len(ids)),
                settings.factor,
                thresholds,
            )
            settings.effort.n_visits.add(len(selected))
            settings.effort.n_compared.add(top_k.n_compared)
            rows, cols = np.nonzero(
                np.isfinite(top_k.scores) & (top_k.scores >= thresholds[:, None])
            )
            hits = make_table_factory(_HITS_SCHEMA)(
                query_ids[rows], top_k.ids[rows, cols], top_k.scores[rows, cols]
            )
            yield from hits.to_batches()
