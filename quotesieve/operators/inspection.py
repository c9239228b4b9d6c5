"""Drill-down queries on the price history, and data quality checks for issues that would distort the screens."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotesieve.functions.logic import any_of
from quotesieve.functions.prices import listing_window, total, traded_value
from quotesieve.operators.joins import filter_by_keys, lookup_join
from quotesieve.schemas import OHLCV_COLUMNS, LISTING_KEYS, STRING, record
from quotesieve.session import create_literal_df

# Values to look up: a list, or a single-column DataFrame for large sets.
LookupValues = Sequence[str] | DataFrame


def lookup_quotes(
    quotes: DataFrame,
    *,
    identifiers: LookupValues | None = None,
    symbols: LookupValues | None = None,
    since: date | None = None,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Return daily quotes with their traded value, filtered by the given arguments.

    A row matches if its ISIN or exchange code is in ``identifiers`` or its symbol is in ``symbols``.
    """
    date_col = F.col("date")
    if since is not None:
        quotes = quotes.filter(date_col >= since)
    if year is not None:
        # A date range is pushed down to the scan; year(date) and quarter(date) would not be.
        start = F.lit(date(year, 1 if quarter is None else 3 * quarter - 2, 1))
        quotes = quotes.filter(
            (date_col >= start)
            & (date_col < F.add_months(start, 12 if quarter is None else 3))
        )
    elif quarter is not None:
        quotes = quotes.filter(F.quarter(date_col) == quarter)

    # Match distinct identifier combinations rather than individual quotes: placeholders and nulls are heavily skewed.
    distinct_ids = quotes.select("isin", "alt_id", "symbol").distinct()
    conditions = []
    for column, values in (
        ("isin", identifiers),
        ("alt_id", identifiers),
        ("symbol", symbols),
    ):
        if values is None:
            continue
        if not isinstance(values, DataFrame):
            values = create_literal_df(
                quotes.sparkSession,
                [(value,) for value in values],
                record(value=STRING),
            )
        flag_col = f"{column}_wanted"
        distinct_ids = lookup_join(
            distinct_ids,
            values.toDF(column).distinct().withColumn(flag_col, F.lit(True)),
            [column],
        )
        conditions.append(F.col(flag_col))
    if conditions:
        quotes = filter_by_keys(
            quotes,
            distinct_ids.filter(any_of(conditions)).select("isin", "alt_id", "symbol"),
        )
    return quotes.select(
        *LISTING_KEYS, "alt_id", "date", *OHLCV_COLUMNS, traded_value().alias("value")
    )


def get_identifiers_by_symbol(stored: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the ISINs stored for each value of ``symbols.symbol``, with row counts."""
    pair_counts = stored.groupBy("symbol", "isin").agg(F.count("*").alias("n_rows"))
    return pair_counts.join(symbols.select("symbol").distinct(), "symbol", "left_semi")


def summarize_days(quotes: DataFrame) -> DataFrame:
    """Return the row count, volume and traded value per exchange and date."""
    return quotes.groupBy("exchange", "date").agg(
        F.count("*").alias("n_rows"),
        total("volume").alias("volume"),
        total(traded_value()).alias("value"),
    )


def count_daily_quality_issues(stored: DataFrame) -> DataFrame:
    """Count missing keys, missing values, invalid price ranges and duplicate listing rows per exchange and date."""
    high = F.col("high")
    low = F.col("low")
    close = F.col("close")
    listing_counts = stored.groupBy(*LISTING_KEYS, "date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(close.isNull() | F.col("volume").isNull()).alias("n_no_value"),
        F.count_if((high < low) | (close < low) | (close > high)).alias("n_bad_range"),
    )
    has_key = F.col("symbol").isNotNull() & F.col("isin").isNotNull()
    return listing_counts.groupBy("exchange", "date").agg(
        total("n_rows").alias("n_rows"),
        total(F.when(~has_key, F.col("n_rows"))).alias("n_no_key"),
        total("n_no_value").alias("n_no_value"),
        total("n_bad_range").alias("n_bad_range"),
        total(F.when(has_key, F.col("n_rows") - 1)).alias("n_surplus"),
    )


def find_trading_gaps(
    quotes: DataFrame, trading_days: DataFrame, min_missed: int = 20
) -> DataFrame:
    """Find gaps in which a listing missed at least ``min_missed`` of its exchange's distinct ``trading_days``.

    No such gap fits inside a bucket of ``min_missed + 1`` calendar days, so only a listing's first and last date
    in each bucket are shuffled.
    """
    bucket = F.floor(F.unix_date("date") / (min_missed + 1))
    gaps = (
        quotes.groupBy(*LISTING_KEYS, bucket)
        .agg(F.min("date").alias("resumed"), F.max("date").alias("last_date"))
        .withColumn(
            "last_seen", F.lag("last_date").over(listing_window().orderBy("resumed"))
        )
        .filter(F.datediff("resumed", "last_seen") > min_missed)
    )
    day_number = F.row_number().over(Window.partitionBy("exchange").orderBy("date"))
    numbered_days = trading_days.select("exchange", "date", day_number)
    for bound_col in ("last_seen", "resumed"):
        gaps = gaps.join(
            numbered_days.toDF("exchange", bound_col, f"{bound_col}_number"),
            ["exchange", bound_col],
        )
    n_missed = F.col("resumed_number") - F.col("last_seen_number") - 1
    return gaps.filter(n_missed >= min_missed).select(
        *LISTING_KEYS, "last_seen", "resumed", n_missed.alias("n_missed")
    )
