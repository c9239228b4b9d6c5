"""Build the daily watchlist from screen hits: merge labels, deduplicate by ISIN and filter out excluded symbols."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.dates import date_key
from quotesieve.functions.logic import any_of
from quotesieve.operators.alerts import suppress_repeat_hits, with_last_reported
from quotesieve.operators.hits import screen_day
from quotesieve.operators.joins import lookup_join
from quotesieve.operators.screens import (
    ALL_SCREENS,
    MONTHLY_SURGE,
    NEW_HIGH,
    QUARTERLY_SURGE,
    TWICE_IN_6_MONTHS,
    Screen,
)
from quotesieve.schemas import LISTING_KEYS, WATCHLIST_SCHEMA
from quotesieve.session import checkpoint


@dataclass(frozen=True)
class WatchlistRules:
    """The screens that feed a watchlist and the rules for deduplicating and filtering their hits.

    With ``one_per_isin``, only one listing per security is kept. Exchanges in ``preferred_exchanges`` take priority
    in the order given. The rest rank by name descending, which already puts NSE before BSE.
    """

    screens: tuple[Screen, ...] = (QUARTERLY_SURGE, TWICE_IN_6_MONTHS)
    one_per_isin: bool = True
    preferred_exchanges: tuple[str, ...] = ()
    # Symbols that are never reported: funds, and three company groups.
    excluded_suffixes: tuple[str, ...] = ("ETF",)
    excluded_prefixes: tuple[str, ...] = ("ADANI", "RELIANCE", "KOTHARI")

    def __post_init__(self):
        names = [screen.name for screen in self.screens]
        if not names or len(set(names)) < len(names):
            raise ValueError(
                f"a watchlist needs at least one screen and each only once, not {names}"
            )

    def excludes(self, symbol: Column) -> Column:
        """Return a boolean column that is true if the symbol is excluded from the watchlist."""
        return any_of(
            [
                *map(symbol.endswith, self.excluded_suffixes),
                *map(symbol.startswith, self.excluded_prefixes),
            ]
        )


DAILY_RULES = WatchlistRules()
EVERY_SCREEN_RULES = WatchlistRules(screens=ALL_SCREENS)
BY_LISTING_RULES = WatchlistRules(
    screens=(
        MONTHLY_SURGE,
        QUARTERLY_SURGE,
        NEW_HIGH,
        replace(TWICE_IN_6_MONTHS, rising_close=True),
    ),
    one_per_isin=False,
    excluded_suffixes=(),
    excluded_prefixes=(),
)
PRESETS = {
    "daily": DAILY_RULES,
    "every_screen": EVERY_SCREEN_RULES,
    "by_listing": BY_LISTING_RULES,
}


def exchange_preference_keys(preferred_exchanges: Sequence[str]) -> list[Column]:
    """Return sort keys that rank a security's preferred listing highest."""
    ascending_priority = F.lit(list(reversed(preferred_exchanges))).cast(
        "array<string>"
    )
    return [
        F.array_position(ascending_priority, F.col("exchange")).alias("standing"),
        F.col("exchange"),
        F.col("symbol"),
    ]


def label_hits(hits: DataFrame, screens: Sequence[Screen]) -> DataFrame:
    """Convert hits to alerts, concatenating the labels of the matched screens into ``filter`` in screen order."""
    labels = F.concat_ws(
        ", ", *(F.when(F.col(screen.name), screen.label) for screen in screens)
    )
    return hits.select(
        "isin",
        "exchange",
        "symbol",
        labels.alias("filter"),
        date_key("run_date").alias("date_str"),
        "run_date",
    )


def prefer_exchange(
    watchlist: DataFrame, preferred_exchanges: Sequence[str] = ()
) -> DataFrame:
    """Keep the preferred listing's row for each ISIN; the labels of the other rows are discarded.

    Uses an aggregation rather than a ranking window to avoid skew from the many listings of a placeholder ISIN.
    """
    preferred_row = F.max(
        F.struct(*exchange_preference_keys(preferred_exchanges), "date_str", "filter")
    )
    deduplicated = (
        watchlist.filter(F.col("isin").isNotNull())
        .groupBy("isin")
        .agg(preferred_row.alias("kept"))
    )
    return deduplicated.select("isin", "kept.*").select(*WATCHLIST_SCHEMA.names)


def build_watchlist(
    quotes: DataFrame,
    day: date,
    alert_history: DataFrame,
    rules: WatchlistRules = DAILY_RULES,
) -> DataFrame:
    """Build the watchlist for ``day``. Exclusions apply last, so an excluded listing is not replaced by another."""
    hits = suppress_repeat_hits(
        screen_day(quotes, day, rules.screens), alert_history, day, rules.screens
    )
    watchlist = label_hits(hits, rules.screens).drop("run_date")
    if rules.one_per_isin:
        watchlist = prefer_exchange(watchlist, rules.preferred_exchanges)
    return watchlist.filter(~rules.excludes(F.col("symbol")))


def explain_watchlist(
    quotes: DataFrame,
    day: date,
    alert_history: DataFrame,
    rules: WatchlistRules = DAILY_RULES,
) -> DataFrame:
    """Return one row per listing and screen hit on ``day``; ``outcome`` says why it is or isn't on the watchlist."""
    screen_structs = [
        F.struct(
            F.lit(screen.name).alias("screen"),
            F.col(screen.name).alias("hit"),
            F.col(f"{screen.name}_reported").alias("reported"),
        )
        for screen in rules.screens
    ]
    screened = with_last_reported(
        screen_day(quotes, day, rules.screens), alert_history, day, rules.screens
    )
    hits = checkpoint(
        screened.select(*LISTING_KEYS, F.inline(F.array(*screen_structs))).filter("hit")
    )

    dedup_keys = ["isin"] if rules.one_per_isin else list(LISTING_KEYS)
    priority = F.struct(*exchange_preference_keys(rules.preferred_exchanges))
    preferred_listings = (
        hits.filter(F.col("reported").isNull())
        .groupBy(*dedup_keys)
        .agg(F.max(priority).alias("winner"))
    )
    outcome = (
        F.when(F.col("reported").isNotNull(), "already_reported")
        .when(priority != F.col("winner"), "other_listing_preferred")
        .when(rules.excludes(F.col("symbol")), "symbol_excluded")
        .otherwise("reported")
    )
    return lookup_join(hits, preferred_listings, dedup_keys).select(
        *LISTING_KEYS,
        "screen",
        outcome.alias("outcome"),
        F.col("reported").alias("last_reported"),
    )


def audit_exchange_preference(
    watchlist: DataFrame, preferred_exchanges: Sequence[str] = ()
) -> DataFrame:
    """Return a watchlist's duplicate ISINs and the exchange that ``prefer_exchange`` keeps for each."""
    return (
        watchlist.filter(F.col("isin").isNotNull())
        .groupBy("isin")
        .agg(
            F.count("*").alias("n_rows"),
            F.sort_array(F.collect_set("exchange")).alias("exchanges"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.max(F.struct(*exchange_preference_keys(preferred_exchanges)))[
                "exchange"
            ].alias("kept_exchange"),
        )
        .filter(F.col("n_rows") > 1)
    )
