"""Approximate profiling of the quote store with mergeable sketches: one scan each, and no shuffle of quotes or keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.dates import MONTHS_PER_UNIT
from quotesieve.functions.prices import traded_value

_PERCENTILES = (50, 90, 99)
# Per-partition sketches are first merged into this many groups, which bounds the work of the final merge task.
_NUM_MERGE_GROUPS = 256


def estimate_value_quantiles(
    quotes: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate daily traded value percentiles per exchange and month, with rank error at most ``relative_error``."""
    estimates = F.percentile_approx(
        traded_value().cast("double"),
        [p / 100 for p in _PERCENTILES],
        int(1 / relative_error),
    )
    return (
        quotes.filter(F.col("close").isNotNull() & F.col("volume").isNotNull())
        .groupBy("exchange", F.trunc("date", "month").alias("period"))
        .agg(
            F.count("*").alias("n_rows"),
            *(estimates[i].alias(f"p{p}") for i, p in enumerate(_PERCENTILES)),
        )
    )


def estimate_active_securities(quotes: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimate the distinct ISINs traded per month, quarter and year; the default standard error is 0.8 percent.

    Only the monthly HyperLogLog sketches are built from quotes. Longer periods are unions of those sketches.
    """
    monthly_sketches = (
        quotes.filter(F.col("isin").isNotNull() & (F.col("volume") > 0))
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("isin", log2_buckets).alias("sketch"),
        )
    )
    periods = [
        F.struct(F.lit(unit).alias("unit"), F.trunc("month", unit).alias("period"))
        for unit in MONTHS_PER_UNIT
    ]
    return (
        monthly_sketches.select(F.inline(F.array(*periods)), "n_rows", "sketch")
        .groupBy("unit", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_securities"),
        )
    )


def find_frequent_isins(quotes: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the ISINs that account for approximately ``min_share`` of rows or more, with estimated row counts.

    The frequent-items sketch is sized to keep the count error below a tenth of that share.
    """
    max_items_tracked = int(35 / min_share)
    top_k = int(2 / min_share)
    return (
        quotes.filter(F.col("isin").isNotNull())
        .groupBy(F.spark_partition_id() % _NUM_MERGE_GROUPS)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(isin, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Group by a constant, because a global aggregate fails to combine sketches on empty input.
        .groupBy(F.lit(True))
        .agg(
            F.sum("n_rows").alias("all_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select("all_rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(F.col("count") >= min_share * F.col("all_rows"))
        .select(F.col("item").alias("isin"), F.col("count").alias("n_rows"))
    )
