"""Multi-day watchlist replay in a single query plan, where each day accounts for the alerts of earlier days.

Only the listing selected for its security counts as reported. A security that keeps qualifying on both exchanges
therefore appears for NSE one day and for BSE the next, so taking the first hit per period would be wrong. Days must
be processed sequentially, but only within a security and quarter, since no state carries across those boundaries.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotesieve.functions.logic import any_of, is_true
from quotesieve.operators.alerts import suppress_repeat_hits, is_in_cooldown
from quotesieve.operators.hits import screen_days
from quotesieve.operators.screens import Screen
from quotesieve.operators.watchlist import (
    DAILY_RULES,
    WatchlistRules,
    label_hits,
    exchange_preference_keys,
)
from quotesieve.schemas import LISTING_KEYS

_MAX_DAYS_IN_QUARTER = 92


def replay(
    quotes: DataFrame,
    run_dates: Sequence[date],
    history: DataFrame,
    rules: WatchlistRules = DAILY_RULES,
) -> DataFrame:
    """Return the alerts that building a watchlist for each of ``run_dates`` in order would produce.

    Only alerts in ``history`` dated before the first run date are considered.
    """
    hits = screen_days(quotes, run_dates, rules.screens)
    return select_alerts(
        suppress_repeat_hits(
            hits, history, min(run_dates, default=date.max), rules.screens
        ),
        rules,
    )


def select_alerts(hits: DataFrame, rules: WatchlistRules) -> DataFrame:
    """Fold over the hits of each security and quarter in date order, and return those to report."""
    dedup_keys = ["isin"] if rules.one_per_isin else list(LISTING_KEYS)
    preference_window = Window.partitionBy(*dedup_keys, "run_date").orderBy(
        *map(F.desc, exchange_preference_keys(rules.preferred_exchanges))
    )
    # A security reports one listing a day, so fewer than 92 of them can have been reported earlier in the quarter.
    # Each day's selected listing is therefore in its top 92, however many listings share a placeholder ISIN.
    candidates = hits.withColumn(
        "place", F.row_number().over(preference_window)
    ).filter(F.col("place") <= _MAX_DAYS_IN_QUARTER)
    candidate_struct = F.struct(
        "run_date",
        "place",
        *LISTING_KEYS,
        rules.excludes(F.col("symbol")).alias("excluded"),
        F.struct(*(screen.name for screen in rules.screens)).alias("flags"),
    )
    queues = candidates.groupBy(*dedup_keys, F.trunc("run_date", "quarter")).agg(
        F.sort_array(F.collect_list(candidate_struct)).alias("queue")
    )
    empty_array = F.array().cast(queues.schema["queue"].dataType.simpleString())
    accepted_hits = F.aggregate(
        "queue",
        empty_array,
        lambda acc, hit: _accept_if_eligible(acc, hit, rules.screens),
    )
    reported = queues.select(F.inline(accepted_hits)).filter(~F.col("excluded"))
    return label_hits(
        reported.select("run_date", *LISTING_KEYS, "flags.*"), rules.screens
    )


def _accept_if_eligible(
    accepted_hits: Column, hit: Column, screens: Sequence[Screen]
) -> Column:
    """Append ``hit`` if its run date has no accepted hit yet and at least one of its flags is not suppressed."""
    active_flags = {
        screen.name: hit["flags"][screen.name]
        & ~_is_suppressed(accepted_hits, hit, screen, screens)
        for screen in screens
    }
    date_has_hit = is_true(
        F.try_element_at(accepted_hits, F.lit(-1))["run_date"] == hit["run_date"]
    )
    updated_hit = hit.withField(
        "flags", F.struct(*(flag.alias(name) for name, flag in active_flags.items()))
    )
    return F.when(
        ~date_has_hit & any_of(active_flags.values()),
        F.concat(accepted_hits, F.array(updated_hit)),
    ).otherwise(accepted_hits)


def _is_suppressed(
    accepted_hits: Column, hit: Column, screen: Screen, screens: Sequence[Screen]
) -> Column:
    """Return whether an earlier accepted hit suppresses ``screen`` for the listing of ``hit``.

    Excluded listings are never reported, so they are never suppressed.
    """
    blocking_screens = [
        other.name
        for other in screens
        if any(label in other.label for label in screen.blocked_by)
    ]

    def suppresses_hit(prior_hit: Column) -> Column:
        is_same_listing = (prior_hit["symbol"] == hit["symbol"]) & (
            prior_hit["exchange"] == hit["exchange"]
        )
        has_blocking_flag = any_of(
            prior_hit["flags"][name] for name in blocking_screens
        )
        return (
            is_same_listing
            & has_blocking_flag
            & is_in_cooldown(screen, prior_hit["run_date"], hit["run_date"])
        )

    return ~hit["excluded"] & F.exists(accepted_hits, suppresses_hit)
