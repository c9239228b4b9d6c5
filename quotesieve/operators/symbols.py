"""Track which security a symbol identified over time. Symbols are reused, so a symbol lookup may return the wrong ISIN."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.operators.intervals import (
    overlap_join,
    find_overlapping_pairs,
    range_join,
)
from quotesieve.schemas import LISTING_KEYS
from quotesieve.session import checkpoint

_LIFETIME_BOUNDS = ("first_date", "last_date")


def get_listing_date_ranges(quotes: DataFrame) -> DataFrame:
    """Return each listing's first and last quote date. The range includes any trading gaps."""
    return quotes.groupBy(*LISTING_KEYS).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def _overlap_columns(
    start_cols: tuple[str, str], end_cols: tuple[str, str]
) -> list[Column]:
    start = F.greatest(*start_cols)
    end = F.least(*end_cols)
    return [
        start.alias("first_date"),
        end.alias("last_date"),
        (F.datediff(end, start) + 1).alias("n_days"),
    ]


def find_symbol_overlaps(quotes: DataFrame) -> DataFrame:
    """Return listing pairs, on any exchange, that used one symbol for two ISINs at once, with the overlap period."""
    pairs = find_overlapping_pairs(
        get_listing_date_ranges(quotes), _LIFETIME_BOUNDS, ["symbol"], identity="isin"
    )
    pair_cols = [
        F.col(f"{side}.{name}").alias(f"{name}_{side}")
        for side in "ab"
        for name in ("exchange", "isin")
    ]
    return pairs.select(
        "symbol",
        *pair_cols,
        *_overlap_columns(
            ("a.first_date", "b.first_date"), ("a.last_date", "b.last_date")
        ),
    )


def listings_behind_alerts(alerts: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each watchlist symbol, return the listings active under it on that exchange and ``run_date``.

    ``is_alerted`` flags the listings whose ISIN is on the watchlist. The others are false matches that a lookup by
    symbol could return.
    """
    alert_symbols = checkpoint(
        alerts.select("run_date", "exchange", "symbol").distinct()
    )
    active_listings = range_join(
        alert_symbols,
        "run_date",
        checkpoint(get_listing_date_ranges(quotes)),
        _LIFETIME_BOUNDS,
        ["exchange", "symbol"],
    )
    alerted_listings = alerts.select(
        "run_date", *LISTING_KEYS, F.lit(True).alias("is_alerted")
    ).distinct()
    # Use a sort-merge join: alerts compress so well that file size underestimates the size of their hash table.
    flagged = active_listings.join(
        alerted_listings.hint("merge"), ["run_date", *LISTING_KEYS], "left"
    ).fillna({"is_alerted": False})
    return flagged.select("run_date", *LISTING_KEYS, *_LIFETIME_BOUNDS, "is_alerted")


def find_substitute_listings(gaps: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each trading gap, return the other listings active under the same symbol during it, on any exchange.

    A match suggests that trading continued on another exchange or ISIN, so a surge after the gap is a false signal.
    """
    gap_ranges = checkpoint(
        gaps.withColumns(
            {"since": F.date_add("last_seen", 1), "until": F.date_sub("resumed", 1)}
        )
    )
    other_listings = checkpoint(
        get_listing_date_ranges(quotes).withColumnsRenamed(
            {"exchange": "other_exchange", "isin": "other_isin"}
        )
    )
    overlaps = overlap_join(
        gap_ranges, ("since", "until"), other_listings, _LIFETIME_BOUNDS, ["symbol"]
    )
    overlap_cols = _overlap_columns(("since", "first_date"), ("until", "last_date"))
    return overlaps.filter("exchange != other_exchange OR isin != other_isin").select(
        *LISTING_KEYS,
        "last_seen",
        "resumed",
        "other_exchange",
        "other_isin",
        *overlap_cols,
    )
