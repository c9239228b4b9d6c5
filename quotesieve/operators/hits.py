"""Evaluate screens on quotes for one or more run dates, independently of previous alerts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.dates import calendar_days, date_in, period_start
from quotesieve.functions.logic import any_of, is_true
from quotesieve.functions.prices import listing_window, total
from quotesieve.operators.highs import flag_trailing_highs
from quotesieve.operators.joins import lookup_join
from quotesieve.operators.periods import (
    add_rollup_columns,
    compute_daily_totals,
    repartition_by_listing,
    build_monthly_series,
    compute_period_totals,
)
from quotesieve.operators.screens import NewHigh, Screen, Surge
from quotesieve.schemas import OHLCV_COLUMNS, LISTING_KEYS


def window_start(screens: Sequence[Screen], day: date) -> date:
    """Return the earliest lookback window start across the screens for ``day``."""
    return min(screen.window_start(day) for screen in screens)


def get_required_months(
    screens: Sequence[Screen], start_date: date, end_date: date
) -> tuple[set[date], set[date]]:
    """Return the months needed only as monthly totals and those needed at daily grain, for an inclusive run range."""
    run_dates = calendar_days(start_date, end_date)
    window_starts = (
        screen.window_start(day) for screen in screens for day in run_dates
    )
    daily_months = {
        period_start(day, "month")
        for day in (*run_dates, *(start for start in window_starts if start.day > 1))
    }
    return {
        period_start(day, "month")
        for day in calendar_days(window_start(screens, start_date), end_date)
    } - daily_months, daily_months


def _aggregate_months(
    quotes: DataFrame, screens: Sequence[Screen], *measures: Column
) -> DataFrame:
    """Aggregate quotes by month and add baselines, sharing one scan, rollup and sort across all screens."""
    baselines = {
        name: column for screen in screens for name, column in screen.baseline().items()
    }
    return (
        build_monthly_series(quotes, *measures)
        .withColumns(baselines)
        .drop("period_lag", "value_lag", "close_lag")
    )


def _aggregate_latest_months(
    quotes: DataFrame, day: date, screens: Sequence[Screen]
) -> DataFrame:
    window_quotes = quotes.filter(
        F.col("date").between(window_start(screens, day), day)
    )
    measures = [measure for screen in screens for measure in screen.month_measures(day)]
    return _aggregate_months(window_quotes, screens, *measures).filter(
        "resumes IS NULL"
    )


def get_passing_listings(quotes: DataFrame, day: date, screen: Screen) -> DataFrame:
    """Return the listings that pass ``screen`` on ``day``, with the screen's metrics."""
    metrics = [metric.alias(name) for name, metric in screen.figures().items()]
    return (
        _aggregate_latest_months(quotes, day, [screen])
        .filter(screen.hits_on(day))
        .select(*LISTING_KEYS, *metrics)
    )


def get_quotes_on_day(quotes: DataFrame, day: date, listings: DataFrame) -> DataFrame:
    """Return the quotes for ``listings`` on ``day``, including duplicates, with the other ``listings`` columns last."""
    return lookup_join(
        quotes.filter(F.col("date") == day).select(
            *LISTING_KEYS, "date", *OHLCV_COLUMNS
        ),
        listings,
        LISTING_KEYS,
        "inner",
    )


def get_quotes_at_high(quotes: DataFrame, day: date, screen: NewHigh) -> DataFrame:
    """Return the quotes on ``day`` whose high equals their listing's trailing high."""
    day_quotes = get_quotes_on_day(
        quotes, day, get_passing_listings(quotes, day, screen)
    )
    return day_quotes.filter(F.col("high") == F.col("high_max")).drop("high_max")


def screen_day(quotes: DataFrame, day: date, screens: Sequence[Screen]) -> DataFrame:
    """Return ``run_date``, the listing keys and a flag named after each screen, for listings that pass any screen."""
    flags = [screen.hits_on(day).alias(screen.name) for screen in screens]
    hits = _aggregate_latest_months(quotes, day, screens).select(
        F.lit(day).alias("run_date"), *LISTING_KEYS, *flags
    )
    return hits.filter(has_any_hit(screens))


def screen_days(
    quotes: DataFrame,
    run_dates: Sequence[date],
    screens: Sequence[Screen],
    n_quotes: int | None = None,
) -> DataFrame:
    """Return the ``screen_day`` hits for all ``run_dates`` in one batch.

    All screens share a single shuffle by listing, and quotes are never replicated per run date. The quotes are
    counted first to size that shuffle, unless ``n_quotes`` provides an estimated row count.
    """
    start_date = min(run_dates, default=date.max)
    end_date = max(run_dates, default=date.max)
    high_screens = [screen for screen in screens if isinstance(screen, NewHigh)]
    surge_screens = [screen for screen in screens if isinstance(screen, Surge)]
    window_quotes = quotes.filter(
        F.col("date").between(window_start(screens, start_date), end_date)
    )
    daily_start = min(
        [start_date, *(screen.window_start(start_date) for screen in high_screens)]
    )
    daily_df = _aggregate_listing_days(
        window_quotes, daily_start, bool(high_screens), n_quotes
    )
    for screen in high_screens:
        daily_df = flag_trailing_highs(daily_df, screen.name, screen.weeks)
    valid_until = {
        s.name: (
            F.when(F.col(s.name), F.col("date"))
            if s in high_screens
            else s.holds_until()
        )
        for s in screens
    }
    hits = _forward_fill_hits(
        _compute_month_to_date(daily_df, start_date, surge_screens, high_screens),
        start_date,
        end_date,
        valid_until,
    )
    return hits.filter(date_in("run_date", run_dates))


def _aggregate_listing_days(
    quotes: DataFrame, daily_start: date, include_high: bool, n_quotes: int | None
) -> DataFrame:
    """Roll quotes up to daily rows from ``daily_start`` onward and monthly rows before it, partitioned by listing."""
    quotes = add_rollup_columns(quotes)
    sums = {name: total(name).alias(name) for name in ("volume", "n_rows")}
    monthly_df = compute_period_totals(
        quotes.filter(F.col("date") < daily_start),
        "month",
        F.max("date").alias("date"),
        sums["n_rows"],
    )
    combined_df = quotes.filter(F.col("date") >= daily_start).unionByName(
        monthly_df, allowMissingColumns=True
    )
    high_aggs = [F.max("high").alias("high")] if include_high else []
    return compute_daily_totals(
        repartition_by_listing(combined_df, n_quotes), *sums.values(), *high_aggs
    )


def _compute_month_to_date(
    daily_df: DataFrame,
    start_date: date,
    surge_screens: Sequence[Surge],
    high_screens: Sequence[NewHigh],
) -> DataFrame:
    """Compute each listing's month-to-date values for the trading days that can affect ``start_date`` or later.

    Each month holds its days (at most 31) in an array, which avoids a join. Month-to-date value never decreases unless
    a daily value is negative. The many months whose total is below every screen's threshold are therefore pruned to
    just the days at a trailing high.
    """
    may_hit = any_of(
        [F.col("may_shrink"), *(screen.within_reach() for screen in surge_screens)]
    )
    flag_cols = [screen.name for screen in high_screens]
    daily_cols = ["date", "value", "close"]
    days_array = F.collect_list(F.struct(*daily_cols, *flag_cols)).alias("days")
    monthly_df = _aggregate_months(
        daily_df, surge_screens, F.expr("bool_or(value < 0) AS may_shrink"), days_array
    )
    days_at_high = F.filter("days", lambda day: any_of(day[flag] for flag in flag_cols))
    monthly_df = monthly_df.filter(~is_true(F.col("resumes") <= start_date))
    monthly_df = monthly_df.withColumn(
        "days", F.when(may_hit, F.col("days")).otherwise(days_at_high)
    ).drop(*daily_cols)

    month_window = listing_window("period").orderBy("date")
    running_cols = {
        "value": F.sum("value").over(month_window),
        "resumes": F.coalesce(F.lead("date").over(month_window), "resumes"),
    }
    return (
        monthly_df.select("*", F.inline("days")).drop("days").withColumns(running_cols)
    )


def _forward_fill_hits(
    month_to_date_df: DataFrame,
    start_date: date,
    end_date: date,
    valid_until: dict[str, Column],
) -> DataFrame:
    """Evaluate each trading day once and forward-fill its hits until the next trade or their ``valid_until`` date."""
    max_valid_until = F.array_max(F.array(*valid_until))
    start = F.greatest("date", F.lit(start_date))
    stop = F.least(max_valid_until, F.date_sub("resumes", 1), F.lit(end_date))
    return (
        month_to_date_df.withColumns(valid_until)
        .withColumn(
            "run_date",
            F.explode(
                F.when(
                    max_valid_until.isNotNull() & (start <= stop),
                    F.sequence(start, stop),
                )
            ),
        )
        .select(
            "run_date",
            *LISTING_KEYS,
            *(
                is_true(F.col("run_date") <= F.col(name)).alias(name)
                for name in valid_until
            )
        )
    )


def has_any_hit(screens: Sequence[Screen]) -> Column:
    """Return whether any screen's flag is set on a row of hits."""
    return any_of(F.col(screen.name) for screen in screens)


def unpivot_hits(hits: DataFrame, screens: Sequence[Screen]) -> DataFrame:
    """Unpivot the flags in ``hits`` to one row per hit, with the screen name in ``screen``."""
    screen_names = [screen.name for screen in screens]
    return (
        hits.unpivot(["run_date", *LISTING_KEYS], screen_names, "screen", "hit")
        .filter("hit")
        .drop("hit")
    )
