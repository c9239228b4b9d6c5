"""Daily, monthly and quarterly rollups per listing, and period-over-period comparisons.

Quotes are always aggregated before a window function is applied. A listing may have any number of raw rows, but the
rollup bounds them by the number of calendar periods, so window partitions don't grow with data volume.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotesieve.functions.prices import (
    growth_ratio,
    last_close,
    listing_window,
    total,
    traded_value,
)
from quotesieve.schemas import LISTING_KEYS, LONG, MONEY, QUOTES_SCHEMA, record

# Each rollup row aggregates ``n_rows`` quotes. The screens accept these rows in place of raw quotes.
ROLLUP_SCHEMA = record(
    *(
        QUOTES_SCHEMA[name]
        for name in (*LISTING_KEYS, "alt_id", "date", "high", "close", "volume")
    ),
    value=MONEY,
    n_rows=LONG,
)
ROWS_PER_TASK_KEY = "spark.quotesieve.rowsPerTask"
# A hash table or a sort of this many quotes takes a few dozen megabytes.
_DEFAULT_ROWS_PER_TASK = 250_000


def repartition_by_listing(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Repartition by listing so that downstream per-listing rollups and windows share one shuffle.

    A listing has about one quote a day, so partial aggregation to days barely reduces the data, yet buffers the
    task's entire input. Instead, the partition count scales with the row count and duplicates are aggregated after
    the shuffle. Triggers a count unless ``n_rows`` provides an estimate.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    n_partitions = -(
        -n_rows // int(spark.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))
    )
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *LISTING_KEYS
    )


def add_rollup_columns(quotes: DataFrame) -> DataFrame:
    """Add ``value`` and ``n_rows``, treating each quote as a one-row rollup. Rolled-up input is returned unchanged."""
    if "n_rows" in quotes.columns:
        return quotes
    return quotes.withColumns({"value": traded_value(), "n_rows": F.lit(1).cast(LONG)})


def roll_up_by_month(quotes: DataFrame, split_dates: Iterable[date] = ()) -> DataFrame:
    """Aggregate to one row per month and raw identifiers, with the last date, last close and maximum high.

    Months are split just before each of ``split_dates``, so identifiers can be repaired afterwards using the
    crosswalk in effect at the time.
    """
    split_flags = [
        F.col("date") >= split_date
        for split_date in sorted(set(split_dates))
        if split_date.day > 1
    ]
    return _roll_up_by(quotes, F.trunc("date", "month"), *split_flags)


def roll_up_by_day(quotes: DataFrame) -> DataFrame:
    """Aggregate to one row per date and identifiers, with the maximum close and high. No screen needs a finer grain."""
    return _roll_up_by(quotes, F.unix_date("date"))


def _roll_up_by(quotes: DataFrame, *group_cols: Column) -> DataFrame:
    sums = [total(name).alias(name) for name in ("volume", "value", "n_rows")]
    return (
        add_rollup_columns(quotes)
        .groupBy(*LISTING_KEYS, "alt_id", *group_cols)
        .agg(
            F.max("date").alias("date"),
            F.max("high").alias("high"),
            last_close().alias("close"),
            *sums,
        )
        .select(*ROLLUP_SCHEMA.names)
    )


def compute_period_totals(
    quotes: DataFrame, unit: str, *extra_aggs: Column
) -> DataFrame:
    """Compute traded value, volume, last close and any ``extra_aggs`` per listing and calendar period."""
    by_period = add_rollup_columns(quotes).groupBy(
        *LISTING_KEYS, F.trunc("date", unit).alias("period")
    )
    return by_period.agg(
        total("value").alias("value"),
        total("volume").alias("volume"),
        last_close().alias("close"),
        *extra_aggs,
    )


def add_lag_columns(totals: DataFrame, *col_names: str) -> DataFrame:
    """Add ``<name>_lag`` for each column, taken from the listing's previous period with data, regardless of gaps."""
    window = listing_window().orderBy("period")
    return totals.withColumns(
        {f"{name}_lag": F.lag(name).over(window) for name in col_names}
    )


def listing_month_window() -> WindowSpec:
    """Return an ordered per-listing window for ``build_monthly_series`` rows; range frames count calendar months."""
    return listing_window().orderBy("month_number")


def build_monthly_series(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build the monthly totals that the screens use, including lagged ``period``, ``value`` and ``close``.

    ``date`` is the listing's last quote date in the month, and ``resumes`` is its next quote date after that.
    """
    monthly = compute_period_totals(
        quotes,
        "month",
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS date"),
        *extra_aggs,
    )
    window = listing_month_window()
    window_cols = {
        f"{name}_lag": F.lag(name).over(window) for name in ("period", "value", "close")
    }
    window_cols["resumes"] = F.lead("first_date").over(window)
    with_month_number = monthly.selectExpr(
        "*", "year(period) * 12 + month(period) - 1 AS month_number"
    )
    return with_month_number.withColumns(window_cols).drop("volume", "first_date")


def _growth(col_name: str) -> Column:
    return growth_ratio(F.col(col_name), F.col(f"{col_name}_lag"))


def compute_period_stats(quotes: DataFrame, unit: str) -> DataFrame:
    """Compute period totals with the lagged value and growth ratio of each metric."""
    metrics = ("value", "volume", "close")
    lagged = add_lag_columns(compute_period_totals(quotes, unit), *metrics)
    return lagged.withColumns({f"{name}_ratio": _growth(name) for name in metrics})


def reconcile_values(quotes: DataFrame, unit: str = "quarter") -> DataFrame:
    """Compare summed daily value with the approximation last close times total volume, with growth ratios for both."""
    totals = compute_period_totals(quotes, unit).withColumn(
        "value_last_close", traded_value()
    )
    return add_lag_columns(totals, "value", "value_last_close").select(
        *totals.columns,
        _growth("value").alias("value_ratio"),
        _growth("value_last_close").alias("last_close_value_ratio"),
        F.format_number("volume", 0).alias("volume_text"),
    )


def compute_daily_totals(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute traded value, maximum close and any ``extra_aggs`` per listing and date."""
    by_day = add_rollup_columns(quotes).groupBy(*LISTING_KEYS, "date")
    return by_day.agg(
        total("value").alias("value"), F.max("close").alias("close"), *extra_aggs
    )
