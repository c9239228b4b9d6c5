"""Queries that run individual screens and evaluate their performance."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotesieve.operators import backtest, highs, hits, lineage, screens, studies
from quotesieve.operators.alerts import filter_unreported
from quotesieve.operators.history import collect_distinct_dates
from quotesieve.operators.identifiers import filter_complete_listing_keys
from quotesieve.operators.periods import compute_period_stats, compute_period_totals
from quotesieve.queries import SCREEN_DAY
from quotesieve.queries.history import open_history
from quotesieve.sources.tables import Tables


def _run_screen(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    screen: screens.Screen,
    as_quotes: bool = False,
) -> DataFrame:
    history = open_history(spark, data_dir, as_of)
    quotes, day = history.listed(), history.day
    past_alerts = Tables(spark, data_dir).or_empty("alert_history")
    listings = filter_unreported(
        hits.get_passing_listings(quotes, day, screen), past_alerts, day, screen
    )
    return hits.get_quotes_on_day(quotes, day, listings) if as_quotes else listings


def monthly_surge(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Find listings not yet reported this month whose value more than tripled month over month as the price rose."""
    return _run_screen(spark, data_dir, as_of, screens.MONTHLY_SURGE)


def quarterly_surge(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Find listings not yet reported this quarter whose value more than doubled from last quarter as the price rose."""
    return _run_screen(spark, data_dir, as_of, screens.QUARTERLY_SURGE)


def thrice_in_12_months(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Return the day's quotes for unreported listings whose monthly value more than doubled three times in a year."""
    return _run_screen(
        spark, data_dir, as_of, screens.THRICE_IN_12_MONTHS, as_quotes=True
    )


def twice_in_6_months(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Return the day's quotes for unreported listings whose monthly value more than doubled twice in six months."""
    return _run_screen(
        spark, data_dir, as_of, screens.TWICE_IN_6_MONTHS, as_quotes=True
    )


def new_high(spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY) -> DataFrame:
    """Return the day's quotes that reach their listing's 52-week high."""
    history = open_history(spark, data_dir, as_of)
    return hits.get_quotes_at_high(history.listed(), history.day, screens.NEW_HIGH)


def rolling_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 52-week high for every listing and day."""
    history = open_history(spark, data_dir)
    return highs.rolling_highs(history.listed(), n_quotes=history.stored.count())


def daily_screen_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five screens on every stored date and return their hits, including repeats."""
    history = open_history(spark, data_dir)
    # The stored row count comes from the file footers; counting repaired quotes would run the repair twice.
    dates = collect_distinct_dates(history.stored)
    n_quotes = history.stored.count()
    hit_flags = hits.screen_days(history.listed(), dates, screens.ALL_SCREENS, n_quotes)
    return hits.unpivot_hits(hit_flags, screens.ALL_SCREENS)


def security_surge(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Find securities whose total value across all listings more than doubled quarter over quarter."""
    history = open_history(spark, data_dir, as_of)
    full_history = filter_complete_listing_keys(
        history.crosswalk.repair(Tables(spark, data_dir)["stored_quotes"])
    )
    return lineage.find_security_surges(
        history.listed(), lineage.group_into_securities(full_history), history.day
    )


def surge_threshold_sweep(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Count monthly surges over a grid of ratio and minimum value thresholds."""
    return studies.sweep_thresholds(
        compute_period_stats(open_history(spark, data_dir, as_of).listed(), "month")
    )


def alert_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns 5, 20 and 60 days after each past alert, counting only days with a price."""
    return studies.compute_forward_returns(
        Tables(spark, data_dir)["alert_history"], open_history(spark, data_dir).listed()
    )


def backtest_screens(
    spark: SparkSession,
    data_dir: str,
    tested: Sequence[screens.Screen] = screens.ALL_SCREENS,
    holding_days: int = backtest.HOLDING_DAYS,
) -> DataFrame:
    """Backtest each screen's hits as a portfolio over all stored dates, benchmarked against the market."""
    history = open_history(spark, data_dir)
    dates = collect_distinct_dates(history.stored)
    n_quotes = history.stored.count()
    return backtest.backtest(history.listed(), dates, tested, holding_days, n_quotes)


def backtest_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize each screen's final portfolio value and maximum drawdown, to help decide which screens to enable."""
    return backtest.summarize(backtest_screens(spark, data_dir, **options))


def top_traded_securities(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY, places: int = 20
) -> DataFrame:
    """Rank the most traded securities in each month."""
    return studies.rank_most_traded(
        compute_period_totals(open_history(spark, data_dir, as_of).listed(), "month"),
        places,
    )


def dual_listing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly trading in dual-listed securities across both exchanges, to show where NSE is less liquid."""
    return studies.compare_exchanges(open_history(spark, data_dir).listed())
