"""Scalable join strategies: size-bounded broadcast joins and shuffle joins that tolerate key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.session import checkpoint

MAX_BROADCAST_ROWS_KEY = "spark.quotesieve.maxBroadcastRows"
# Assumes narrow rows of numbers or identifiers. Long strings count as one extra row per _BYTES_PER_ROW bytes.
_DEFAULT_MAX_BROADCAST_ROWS = 500_000
_BYTES_PER_ROW = 128
# Bloom filter size in 64-bit words, giving a false positive rate of 1% at ten million keys.
_BLOOM_WORDS = 1 << 21
MAX_BLOOM_KEYS_KEY = "spark.quotesieve.maxBloomKeys"
# The false positive rate is 5% at this limit and 80% at five times as many keys.
_DEFAULT_MAX_BLOOM_KEYS = 20_000_000
_PARTITION_COUNT_UPPER_BOUND = 1_000_000
# Each tile compares about a million row pairs, and each task processes a few dozen tiles.
TILE_ROWS = 1024
_TILES_PER_TASK = 32
_MAX_TASKS = 200_000


def _get_max_broadcast_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_KEY, str(_DEFAULT_MAX_BROADCAST_ROWS)
        )
    )


def can_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Return whether a DataFrame known to have at most ``max_rows`` rows is within the broadcast limit."""
    return max_rows <= _get_max_broadcast_rows(df)


def estimate_effective_rows(df: DataFrame) -> int:
    """Return the row count adjusted for size in bytes, so that long strings count toward the broadcast limit."""
    n_bytes = F.octet_length(
        F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    )
    return (
        df.agg(F.count("*") + F.floor(F.sum(n_bytes) / _BYTES_PER_ROW)).first()[0] or 0
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if ``df`` fits, otherwise a sort-merge join, in which Spark can split skewed keys."""
    return F.broadcast(df) if can_broadcast(df, max_rows) else df.hint("merge")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, to a ``lookup_df`` that has one row per key.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both join sides come directly from a
    shuffle. A table just aggregated by the join key would reuse its partitioning, which prevents the split.
    Coalescing it to more partitions than it has moves no data, but forces Spark to shuffle it for the join.
    """
    return rows.join(lookup_df.coalesce(_PARTITION_COUNT_UPPER_BOUND), list(keys), how)


def lookup_join_by_frequency(
    rows: DataFrame, lookup_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner join to a ``lookup_df`` with one narrow row per key, whose ``count_col`` counts that key's ``rows``.

    With a broadcast limit of n rows, fewer than n keys can each account for more than 1/n of all rows. Those hot keys
    are broadcast, and only the rows of the remaining, unskewed keys are shuffled. ``rows`` is read twice.
    """
    total_rows, n_keys = lookup_df.agg(F.sum(count_col), F.count("*")).first()
    if can_broadcast(lookup_df, n_keys):
        return rows.join(F.broadcast(lookup_df.drop(count_col)), key)
    is_hot = F.col(count_col) > total_rows // max(_get_max_broadcast_rows(lookup_df), 1)
    hot_df = F.broadcast(lookup_df.filter(is_hot).drop(count_col))
    cold_df = lookup_df.filter(~is_hot).drop(count_col)
    return rows.join(hot_df, key).union(
        rows.join(hot_df, key, "left_anti").join(cold_df.hint("merge"), key)
    )


def bloom_join(
    rows: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows matching ``keys_df`` on all its columns, plus false positives; ``left_anti`` returns the rest.

    Only a Bloom filter is broadcast, and its size is bounded regardless of key count or length. Wide rows are thus
    filtered in the scan tasks. For an exact result, join the data extracted from them to ``keys_df``.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = key_hash.bitwiseAND(_BLOOM_WORDS - 1)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 38, 44, 50)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        how,
    )


def fits_bloom_filter(keys_df: DataFrame) -> bool:
    """Return whether there are few enough keys for a low :func:`bloom_join` false positive rate. Triggers a count."""
    return keys_df.count() <= int(
        keys_df.sparkSession.conf.get(MAX_BLOOM_KEYS_KEY, str(_DEFAULT_MAX_BLOOM_KEYS))
    )


def bloom_prefiltered_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Inner join wide ``rows`` to the distinct rows of ``keys_df``, for key sets that saturate a Bloom filter.

    Rows that pass the filter are shuffled once, which is much cheaper than parsing the false positives.
    """
    return bloom_join(rows, keys_df.select(key)).join(
        keys_df.distinct().hint("merge"), key
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, plus at most a few percent of the rest, for any number of keys.

    ``rows`` is not shuffled as long as the keys fit in a Bloom filter.
    """
    keys = keys_df.select(key)
    return (
        bloom_join(rows, keys)
        if fits_bloom_filter(keys)
        else bloom_prefiltered_join(rows, keys, key).select(*rows.columns)
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return exactly the rows matching ``keys_df`` on all its columns (null-safe); ``left_anti`` returns the rest.

    If the keys are too large to broadcast, only the rows that pass a Bloom filter built from them are shuffled.
    """
    keys = checkpoint(keys_df.distinct())
    renamed_keys = keys.toDF(*(f"_wanted_{name}" for name in keys.columns))
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns
    ]
    if can_broadcast(keys, estimate_effective_rows(keys)):
        return rows.join(F.broadcast(renamed_keys), join_condition, how)
    verified_df = bloom_join(rows, keys).join(
        renamed_keys.coalesce(_PARTITION_COUNT_UPPER_BOUND).hint("merge"),
        join_condition,
        how,
    )
    return (
        verified_df
        if how == "left_semi"
        else verified_df.union(bloom_join(rows, keys, how))
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run a many-to-many inner join on ``keys``, where both sides may be arbitrarily skewed.

    The cost of a key is the product of its row counts on the two sides, but AQE sees only their size in bytes. Rows are
    therefore counted first, and each hot key is salted into tiles of about ``tile_rows`` squared pairs, spread across
    tasks. Both sides are read twice. Disable ``may_broadcast`` for inputs whose size Spark underestimates.
    """

    def apply_join_hint(df: DataFrame) -> DataFrame:
        return df if may_broadcast else df.hint("merge")

    key_hash = F.xxhash64(*keys).alias("_code")
    hashes_df = left.select(key_hash, F.lit(True).alias("is_left")).union(
        right.select(key_hash, F.lit(False))
    )
    n_grid_rows, n_grid_cols = (
        F.ceil(F.count_if(F.col("is_left") == is_left) / tile_rows)
        for is_left in (True, False)
    )
    grids = hashes_df.groupBy("_code").agg(
        n_grid_rows.alias("_rows"), n_grid_cols.alias("_columns")
    )
    grids = checkpoint(grids.filter("_rows * _columns > 1"))
    n_grids, n_tiles = grids.agg(F.count("*"), F.expr("sum(_rows * _columns)")).first()
    if not n_grids:
        return left.join(apply_join_hint(right), list(keys))
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_partitions, min(n_tiles // _TILES_PER_TASK, _MAX_TASKS))
    tile_keys = [*keys, "_row", "_column"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        """Salt each row along one axis of its key's tile grid and replicate it along the other."""
        n_salts, n_replicas = (
            F.coalesce(f"{name}s", F.lit(1)) for name in (salt_col, replica_col)
        )
        with_grid_df = df.withColumn("_code", key_hash).join(
            broadcast_if_small(grids, n_grids), "_code", "left"
        )
        salt = F.pmod(F.hash(*df.columns), n_salts)
        replica = F.explode(F.sequence(F.lit(0), n_replicas - 1))
        return with_grid_df.select(
            *df.columns, salt.alias(salt_col), replica.alias(replica_col)
        ).repartition(n_tasks, *tile_keys)

    return (
        salt_and_replicate(left, "_row", "_column")
        .join(apply_join_hint(salt_and_replicate(right, "_column", "_row")), tile_keys)
        .drop("_row", "_column")
    )
