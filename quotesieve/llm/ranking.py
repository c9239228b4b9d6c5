"""Merge per-task top-k results into a global top-k for each query."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of per-task results merged for a query in one step.
_FAN_IN = 1024


def top_k_per_query(
    candidates: DataFrame, query_col: str, item_col: str, k: int, n_sources: int
) -> DataFrame:
    """Return ``(query_col, rank, item_col, score)`` for each query's top ``k`` scores.

    Ranks start at 1, and ties are broken by the smaller item. ``candidates`` has up to ``k`` rows per query from each
    of ``n_sources``. With many sources, hash buckets are reduced to ``k`` rows first to limit each task's fan-in.
    """

    def keep_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.desc("score"), item_col)
        )
        return df.select(query_col, rank.alias("rank"), item_col, "score").filter(
            F.col("rank") <= k
        )

    while (n_sources := math.ceil(n_sources / _FAN_IN)) > 1:
        candidates = keep_top_k(
            candidates,
            query_col,
            F.pmod(F.xxhash64(item_col, F.lit(n_sources)), n_sources),
        )
    return keep_top_k(candidates, query_col)
