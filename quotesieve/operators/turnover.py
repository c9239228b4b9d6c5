"""Aggregate traded value at several grains, to distinguish a listing's surge from a sector or market-wide one.

Quotes are pre-aggregated by exchange, ISIN and month. Only those aggregates are joined to sectors and expanded for
each grain, so the quotes are scanned once and a placeholder ISIN, at one row a month like any other, causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quotesieve.functions.attributes import get_attribute
from quotesieve.functions.prices import safe_divide, total, traded_value
from quotesieve.markets import PLACEHOLDER_ISIN
from quotesieve.schemas import MONEY
from quotesieve.session import checkpoint

# Maps each dimension to the flag column that marks a row as a subtotal over that dimension.
DIMENSIONS = {
    "exchange": "all_exchanges",
    "sector": "all_sectors",
    "period": "all_periods",
}


def get_sectors_by_isin(directory: DataFrame) -> DataFrame:
    """Return the ``sector`` of each non-placeholder ISIN, taken from the company whose name sorts last."""
    companies = directory.filter(F.col("isin") != PLACEHOLDER_ISIN)
    return companies.groupBy("isin").agg(
        F.max_by(get_attribute("attrs", "sector"), "name").alias("sector")
    )


def _aggregate_security_months(quotes: DataFrame, directory: DataFrame) -> DataFrame:
    monthly_totals = quotes.groupBy(
        "exchange", "isin", F.trunc("date", "month").alias("period")
    ).agg(
        F.count("*").alias("n_rows"),
        total("volume").alias("volume"),
        total(traded_value()).alias("value"),
    )
    return monthly_totals.join(get_sectors_by_isin(directory), "isin", "left")


def _totals(grouped: GroupedData, dimensions: Sequence[str]) -> DataFrame:
    return grouped.agg(
        *((F.grouping(name) == 1).alias(DIMENSIONS[name]) for name in dimensions),
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("isin").alias("n_securities"),
        F.sum("volume").alias("volume"),
        F.sum("value").cast(MONEY).alias("value"),
    )


def build_turnover_cube(
    quotes: DataFrame,
    directory: DataFrame,
    grains: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Aggregate row count, security count, volume and value per grain, by default for every subset of ``DIMENSIONS``.

    In a subtotal row, the rolled-up dimension is null and its flag is set. An unknown sector is null without the flag.
    Dimensions that appear in none of the ``grains`` are omitted.
    """
    monthly_totals = _aggregate_security_months(quotes, directory)
    if grains is None:
        return _totals(monthly_totals.cube(*DIMENSIONS), list(DIMENSIONS))
    if unknown := {name for grain in grains for name in grain} - DIMENSIONS.keys():
        raise ValueError(
            f"unknown dimensions {sorted(unknown)}; expected some of {', '.join(DIMENSIONS)}"
        )
    dimensions = [name for name in DIMENSIONS if any(name in grain for grain in grains)]
    grouping_sets = sorted(
        {tuple(name for name in dimensions if name in grain) for grain in grains}
    )
    return _totals(monthly_totals.groupingSets(grouping_sets, *dimensions), dimensions)


def compute_sector_growth(quotes: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute each sector's monthly ``share`` of market turnover, and month-over-month sector and market growth.

    Growth is null if the previous calendar month has no rows or no value.
    """
    sector_window = Window.partitionBy("all_sectors", "sector").orderBy("period")
    is_consecutive = F.lag("period").over(sector_window) == F.add_months("period", -1)
    growth = F.when(
        is_consecutive, safe_divide(F.col("value"), F.lag("value").over(sector_window))
    )
    totals = build_turnover_cube(quotes, directory, [("sector", "period"), ("period",)])
    totals = checkpoint(
        totals.select(
            "all_sectors", "sector", "period", "value", growth.alias("growth")
        )
    )
    # One row per calendar month, so small enough to broadcast.
    market = totals.filter("all_sectors").selectExpr(
        "period", "value AS market_value", "growth AS market_growth"
    )
    share = safe_divide(F.col("value"), F.col("market_value"))
    sectors = totals.filter("NOT all_sectors").join(F.broadcast(market), "period")
    return sectors.select(
        "sector", "period", "value", share.alias("share"), "growth", "market_growth"
    )
