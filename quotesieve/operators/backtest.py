"""Backtest each screen against a whole-market benchmark. Transaction costs and stock splits are ignored."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotesieve.functions.prices import listing_window, safe_divide
from quotesieve.operators.hits import screen_days
from quotesieve.operators.periods import repartition_by_listing
from quotesieve.operators.screens import ALL_SCREENS, Screen
from quotesieve.schemas import DATE, LISTING_KEYS, record
from quotesieve.session import create_literal_df

MARKET = "market"
HOLDING_DAYS = 30


def _daily_returns(
    quotes: DataFrame,
    hits: DataFrame | None,
    screen_names: Sequence[str],
    holding_days: int,
    n_quotes: int,
) -> DataFrame:
    """Compute daily gross returns (``move``), with a flag for each screen that holds the listing on that ``date``.

    Hits and prices are unioned and aggregated to one row per listing and date in a single shuffle. A window then
    finds each screen's latest earlier hit, which avoids duplicating a hit for every day of its holding period.
    """
    events = quotes.filter(F.col("close") > 0).select(*LISTING_KEYS, "date", "close")
    if hits is not None:
        events = events.unionByName(
            hits.withColumnRenamed("run_date", "date"), allowMissingColumns=True
        )
    by_day = repartition_by_listing(events, n_quotes).groupBy(*LISTING_KEYS, "date")
    timeline = by_day.agg(
        F.max("close").alias("price"),
        *(F.max(name).alias(name) for name in screen_names),
    )
    price = F.col("price")
    prior_days_window = (
        listing_window().orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    )
    gross_return = safe_divide(
        price, F.last(price, ignorenulls=True).over(prior_days_window)
    )
    last_hits = {
        name: F.max(F.when(F.col(name), F.col("date"))).over(prior_days_window)
        for name in screen_names
    }
    holding_flags = [
        (F.datediff("date", last_hit) <= holding_days).alias(name)
        for name, last_hit in last_hits.items()
    ]
    return timeline.select(
        "date", gross_return.alias("move"), F.lit(True).alias(MARKET), *holding_flags
    ).filter("move IS NOT NULL")


def backtest(
    quotes: DataFrame,
    dates: Sequence[date],
    screens: Sequence[Screen] = ALL_SCREENS,
    holding_days: int = HOLDING_DAYS,
    n_quotes: int | None = None,
) -> DataFrame:
    """Compute ``growth``, ``wealth`` and ``share_of_peak`` for each ``portfolio`` on each of the ``dates``.

    A screen's portfolio holds the listings it hit 1 to ``holding_days`` calendar days earlier, equally weighted. A
    listing's gross return is its highest positive close of the day divided by the previous one, regardless of age.
    ``growth`` is the mean of the ``n_moves`` returns, or 1 if there are none. ``wealth`` compounds it from 1, and
    ``share_of_peak`` is wealth relative to its running maximum. Later quotes never affect earlier rows.

    The quotes are counted first to size the shuffles, unless ``n_quotes`` provides an approximate row count.
    """
    if holding_days < 1:
        raise ValueError(
            f"a listing must be held for at least a day, not {holding_days}"
        )
    screen_names = [screen.name for screen in screens]
    n_quotes = quotes.count() if n_quotes is None else n_quotes
    hits = screen_days(quotes, dates, screens, n_quotes) if screens else None
    returns = _daily_returns(quotes, hits, screen_names, holding_days, n_quotes)
    calendar = create_literal_df(
        quotes.sparkSession, [(day,) for day in dates], record(date=DATE)
    )
    portfolios = [
        F.struct(
            F.lit(name).alias("portfolio"),
            F.count_if(name).alias("n_moves"),
            F.coalesce(F.avg(F.when(F.col(name), F.col("move"))), F.lit(1.0)).alias(
                "growth"
            ),
        )
        for name in (MARKET, *screen_names)
    ]
    daily_stats = (
        returns.unionByName(calendar, allowMissingColumns=True)
        .groupBy("date")
        .agg(F.array(*portfolios).alias("all"))
    )
    # Window partitions stay small: each portfolio has only one row per calendar date.
    cumulative_window = Window.partitionBy("portfolio").orderBy("date")
    return (
        daily_stats.select("date", F.inline("all"))
        .select(
            "portfolio",
            "date",
            "n_moves",
            "growth",
            F.product("growth").over(cumulative_window).alias("wealth"),
        )
        .withColumn(
            "share_of_peak",
            F.col("wealth")
            / F.greatest(F.max("wealth").over(cumulative_window), F.lit(1.0)),
        )
    )


def summarize(daily_results: DataFrame) -> DataFrame:
    """Summarize a :func:`backtest` per portfolio: final wealth, worst drawdown, days invested and mean holdings."""
    is_invested = F.col("n_moves") > 0
    return daily_results.groupBy("portfolio").agg(
        F.max_by("wealth", "date").alias("final_wealth"),
        F.min("share_of_peak").alias("least_share_of_peak"),
        F.count_if(is_invested).alias("n_days_invested"),
        F.avg(F.when(is_invested, F.col("n_moves"))).alias("mean_moves"),
    )
