"""Daily trailing 52-week highs and the minimal state needed to update them incrementally."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotesieve.functions.logic import is_true
from quotesieve.functions.prices import listing_window, safe_divide
from quotesieve.operators.periods import repartition_by_listing
from quotesieve.schemas import LISTING_KEYS

HIGH_WEEKS = 52
_FORTNIGHT_DAYS = 14


def _trailing_max(value: Column, weeks: int) -> Column:
    """Return a window expression for a listing's maximum ``value`` from ``weeks`` before ``date`` through ``date``.

    Spark recomputes a sliding frame every time it moves, which costs 250 steps per row for a year of quotes. Here
    only the two ends of the frame slide daily. The middle is covered by whole 14-day buckets, so it is recomputed
    only once per bucket.
    """
    epoch_day = F.unix_date("date")
    lookback_days = 7 * weeks
    day_window = listing_window().orderBy(epoch_day)
    bucket_window = listing_window().orderBy(F.floor(epoch_day / _FORTNIGHT_DAYS))
    n_full_buckets = lookback_days // _FORTNIGHT_DAYS - 1
    if n_full_buckets < 1:
        return F.max(value).over(day_window.rangeBetween(-lookback_days, 0))
    return F.greatest(
        F.max(value).over(
            day_window.rangeBetween(-lookback_days, -n_full_buckets * _FORTNIGHT_DAYS)
        ),
        F.max(value).over(day_window.rangeBetween(-_FORTNIGHT_DAYS, 0)),
        F.max(value).over(bucket_window.rangeBetween(-n_full_buckets, -1)),
    )


def _aggregate_daily_highs(quotes: DataFrame, n_quotes: int | None) -> DataFrame:
    highs = repartition_by_listing(quotes.filter(F.col("high").isNotNull()), n_quotes)
    return highs.groupBy(*LISTING_KEYS, "date").agg(F.max("high").alias("high"))


def flag_trailing_highs(
    daily_df: DataFrame, flag_col: str, weeks: int = HIGH_WEEKS
) -> DataFrame:
    """Add ``flag_col``, true where ``high`` equals the trailing high. Expects one row per listing and date."""
    return daily_df.withColumn(
        flag_col, is_true(F.col("high") == _trailing_max(F.col("high"), weeks))
    )


def rolling_highs(
    quotes: DataFrame, weeks: int = HIGH_WEEKS, n_quotes: int | None = None
) -> DataFrame:
    """Return the trailing high, its latest date and the ratio of the daily high to it, per listing and day."""
    peaks = _aggregate_daily_highs(quotes, n_quotes).withColumn(
        "peak", _trailing_max(F.struct("high", "date"), weeks)
    )
    return peaks.select(
        *LISTING_KEYS,
        "date",
        "high",
        F.col("peak.high").alias("high_max"),
        F.col("peak.date").alias("high_date"),
        safe_divide(F.col("high"), F.col("peak.high")).alias("share_of_high"),
    )


def get_candidate_highs(
    quotes: DataFrame, weeks: int = HIGH_WEEKS, n_quotes: int | None = None
) -> DataFrame:
    """Return the daily highs that could still be a listing's trailing high as more quotes arrive.

    A high is dropped once a later day matches or exceeds it, or the listing has traded more than ``weeks`` after
    it. The result can be unioned with new or late-arriving quotes and reduced again.
    """
    newest_first = listing_window().orderBy(F.desc("date"))
    max_later_high = F.max("high").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    age_days = F.datediff(F.first("date").over(newest_first), "date")
    is_candidate = F.coalesce(F.col("high") > max_later_high, F.lit(True)) & (
        age_days <= 7 * weeks
    )
    return (
        _aggregate_daily_highs(quotes, n_quotes)
        .withColumn("stands", is_candidate)
        .filter("stands")
        .drop("stands")
    )


def prune_candidate_highs(highs: Column, weeks: int = HIGH_WEEKS) -> Column:
    """Apply the :func:`get_candidate_highs` rule to one listing's array of ``date`` and ``high`` structs.

    The array must be non-empty. The result is ordered newest first.
    """

    def append_if_candidate(acc: Column, entry: Column) -> Column:
        in_window = F.datediff(acc[0]["date"], entry["date"]) <= 7 * weeks
        is_candidate = in_window & (entry["high"] > F.element_at(acc, -1)["high"])
        return F.when(is_candidate, F.concat(acc, F.array(entry))).otherwise(acc)

    newest_first = F.sort_array(highs, asc=False)
    return F.aggregate(newest_first, F.array(F.array_max(highs)), append_if_candidate)


def get_current_highs(candidate_highs: DataFrame) -> DataFrame:
    """Return each listing's trailing high as of its last date, computed from its candidate highs."""
    return (
        candidate_highs.groupBy(*LISTING_KEYS)
        .agg(
            F.max("date").alias("last_date"),
            F.max("high").alias("high_max"),
            F.max_by("date", "high").alias("high_date"),
        )
        .withColumn("at_high", F.col("high_date") == F.col("last_date"))
    )
