"""The ingestion calendar: loaded and expected dates per exchange, and the status of download attempts.

Calendar tables have at most one row per exchange and date, regardless of the number of quotes.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.functions.dates import date_in, date_key, day_file_name, months_before
from quotesieve.functions.logic import any_of, is_true
from quotesieve.markets import EXCHANGES, FIRST_LOAD_MONTHS, Exchange
from quotesieve.operators.day_files import validate_attempts
from quotesieve.schemas import DATE, STRING, record
from quotesieve.session import create_literal_df

ExchangeDay = tuple[str, date]
_DAY_KEY = ["exchange", "date"]


def distinct_exchange_days(quotes: DataFrame) -> DataFrame:
    """Return the distinct ``(exchange, date)`` pairs."""
    return quotes.select(*_DAY_KEY).distinct()


def collect_days(df: DataFrame) -> set[ExchangeDay]:
    """Collect the distinct ``(exchange, date)`` pairs to the driver as a set."""
    return {tuple(row) for row in distinct_exchange_days(df).collect()}


def is_in_days(days: Collection[ExchangeDay]) -> Column:
    """Build a predicate that matches the given exchange days and supports partition pruning."""
    dates_by_exchange = {}
    for exchange, day in sorted(days):
        dates_by_exchange.setdefault(exchange, []).append(day)
    return any_of(
        (F.col("exchange") == name) & date_in("date", dates)
        for name, dates in dates_by_exchange.items()
    )


def filter_by_days(df: DataFrame, days: Collection[ExchangeDay]) -> DataFrame:
    """Return the rows for the given exchange days."""
    return df.filter(is_in_days(days))


def filter_files_by_date(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter files or lines to an inclusive trade date range by ``file_name``, before unzipping or parsing."""
    return df.filter(
        F.col("file_name").between(f"{start_date:%Y%m%d}.csv", f"{end_date:%Y%m%d}.csv")
    )


def fixed_start_dates(
    spark: SparkSession, start_date: date, exchanges: Sequence[Exchange] = EXCHANGES
) -> DataFrame:
    """Return ``(exchange, start)`` with the same start date for every exchange."""
    return create_literal_df(
        spark,
        [(exchange.name, start_date) for exchange in exchanges],
        record(exchange=STRING, start=DATE),
    )


def incremental_start_dates(
    loaded_days: DataFrame, today: date, exchanges: Sequence[Exchange] = EXCHANGES
) -> DataFrame:
    """Return ``(exchange, start)``: the day after the latest loaded date, or the initial load start if there is none."""
    latest_dates = loaded_days.groupBy("exchange").agg(F.max("date").alias("latest"))
    initial_starts = fixed_start_dates(
        loaded_days.sparkSession, months_before(today, FIRST_LOAD_MONTHS), exchanges
    )
    start_date = F.coalesce(F.date_add("latest", 1), "start")
    return initial_starts.join(latest_dates, "exchange", "left").select(
        "exchange", start_date.alias("start")
    )


def business_days(
    start_dates: DataFrame, end_date: date, holidays: DataFrame
) -> DataFrame:
    """Explode each row's ``start`` into one ``date`` per business day of its exchange, through ``end_date``."""
    return (
        start_dates.filter(F.col("start") <= end_date)
        .withColumn("date", F.explode(F.sequence("start", F.lit(end_date))))
        .filter(F.weekday("date") < 5)
        .join(holidays, _DAY_KEY, "left_anti")
        .drop("start")
    )


def missing_days(
    start_dates: DataFrame, end_date: date, holidays: DataFrame, loaded_days: DataFrame
) -> DataFrame:
    """Return the business days that have not been loaded."""
    return business_days(start_dates, end_date, holidays).join(
        loaded_days, _DAY_KEY, "left_anti"
    )


def download_url(exchanges: Sequence[Exchange] = EXCHANGES) -> Column:
    """Build the day file URL from a row's exchange and date."""
    template = F.coalesce(
        *(
            F.when(F.col("exchange") == exchange.name, exchange.url_template)
            for exchange in exchanges
        )
    )
    return F.replace(template, F.lit("{day}"), date_key("date"))


def plan_downloads(
    loaded_days: DataFrame,
    holidays: DataFrame,
    today: date,
    weeks: int,
    exchanges: Sequence[Exchange] = EXCHANGES,
) -> DataFrame:
    """List the files to download for each ``mode``: ``update``, ``last_weeks`` and ``two_years``."""
    spark = loaded_days.sparkSession
    starts_by_mode = {
        "update": incremental_start_dates(loaded_days, today, exchanges),
        "last_weeks": fixed_start_dates(
            spark, today - timedelta(weeks=weeks), exchanges
        ),
        "two_years": fixed_start_dates(
            spark, months_before(today, FIRST_LOAD_MONTHS), exchanges
        ),
    }
    start_dates = reduce(
        DataFrame.unionByName,
        (df.withColumn("mode", F.lit(mode)) for mode, df in starts_by_mode.items()),
    )
    return missing_days(start_dates, today, holidays, loaded_days).select(
        "mode", *_DAY_KEY, download_url(exchanges).alias("url")
    )


def ingest_status(
    files: DataFrame,
    stored_quotes: DataFrame,
    holidays: DataFrame,
    start_date: date,
    end_date: date,
    exchanges: Sequence[Exchange] = EXCHANGES,
) -> DataFrame:
    """Return the ``status`` and download attempt counts for each business day in the inclusive date range."""
    is_unavailable = is_true(
        (F.col("http_status") == 404) | (F.col("error") == "timeout")
    )
    attempt_stats = (
        validate_attempts(filter_files_by_date(files, start_date, end_date), exchanges)
        .groupBy("exchange", "file_name", "segment")
        .agg(
            F.count("*").alias("n_attempts"),
            F.bool_or(F.col("fault").isNull()).alias("read"),
            F.bool_and(is_unavailable).alias("no_data"),
        )
        .groupBy("exchange", "file_name")
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            F.count("*").alias("n_segments"),
            F.count_if("read").alias("n_segments_read"),
            F.bool_and("no_data").alias("no_data"),
        )
    )
    loaded_days = distinct_exchange_days(
        stored_quotes.filter(F.col("date").between(start_date, end_date))
    ).withColumn("present", F.lit(True))
    count_columns = ["n_attempts", "n_segments", "n_segments_read"]
    status = (
        F.when(F.col("present"), "already_present")
        .when(F.col("n_segments_read") > 0, "loaded")
        .when(F.col("n_attempts") == 0, "not_tried")
        .when(F.col("no_data"), "no_data")
        .otherwise("failed")
    )
    return (
        business_days(
            fixed_start_dates(files.sparkSession, start_date, exchanges),
            end_date,
            holidays,
        )
        .join(loaded_days, _DAY_KEY, "left")
        .withColumn("file_name", day_file_name("date"))
        .join(attempt_stats, ["exchange", "file_name"], "left")
        .fillna(0, count_columns)
        .select(*_DAY_KEY, status.alias("status"), *count_columns)
    )
