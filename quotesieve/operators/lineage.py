"""Listing lineage: successor detection and entity resolution across symbol and ISIN changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.dates import period_start
from quotesieve.functions.prices import traded_value
from quotesieve.markets import PLACEHOLDER_ISIN
from quotesieve.operators.graphs import find_connected_components
from quotesieve.operators.joins import lookup_join
from quotesieve.operators.screens import QUARTERLY_SURGE, PeriodSurge
from quotesieve.schemas import LISTING_KEYS
from quotesieve.session import checkpoint

SECURITY_KEYS = ("root_isin", "root_exchange", "root_symbol")


def compute_listing_lifetimes(quotes: DataFrame) -> DataFrame:
    """Return the first date, last date and distinct date count for each listing.

    Each month's dates are encoded as a bitmask, so the distinct count doesn't shuffle one row per day.
    """
    monthly = quotes.groupBy(*LISTING_KEYS, F.trunc("date", "month")).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.expr("bit_or(shiftleft(1L, dayofmonth(date)))").alias("days"),
    )
    return monthly.groupBy(*LISTING_KEYS).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum(F.bit_count("days")).alias("n_days"),
    )


def _add_successor(
    listings: DataFrame, candidates: DataFrame, kept: str, changed: str
) -> DataFrame:
    """Add ``next_<changed>`` from the earliest candidate that starts after the listing ends.

    Candidates are matched on exchange and the ``kept`` column. They are first deduplicated to one per start date,
    so the array that each listing searches is bounded by the number of calendar days.
    """
    candidate_starts = (
        candidates.groupBy("exchange", kept, "first_date")
        .agg(F.min(changed).alias("name"))
        .groupBy("exchange", kept)
        .agg(
            F.sort_array(F.collect_list(F.struct("first_date", "name"))).alias("starts")
        )
    )
    later_starts = F.filter(
        "starts", lambda start: start["first_date"] > F.col("last_date")
    )
    joined = lookup_join(listings, candidate_starts, ["exchange", kept])
    return joined.select(
        *listings.columns, F.get(later_starts, 0)["name"].alias(f"next_{changed}")
    )


def find_successors(quotes: DataFrame) -> DataFrame:
    """Return each listing's lifetime and the successor symbol or ISIN under which trading continued."""
    listings = checkpoint(compute_listing_lifetimes(quotes))
    real_isin_listings = listings.filter(F.col("isin") != PLACEHOLDER_ISIN)
    with_next_symbol = _add_successor(
        listings, real_isin_listings, kept="isin", changed="symbol"
    )
    return _add_successor(with_next_symbol, listings, kept="symbol", changed="isin")


def group_into_securities(quotes: DataFrame) -> DataFrame:
    """Group listings into securities, each keyed by the minimum ``(isin, exchange, symbol)`` of its listings.

    Listings are linked transitively if they share a non-placeholder ISIN, or a symbol or ``alt_id`` on the same
    exchange. To keep the connected-components graph small, listings with the same non-placeholder ISIN collapse
    into one node, and nodes that share a symbol or ``alt_id`` link to the minimum such node rather than pairwise.
    """
    has_real_isin = F.col("isin") != PLACEHOLDER_ISIN
    node_fields = [
        F.when(has_real_isin, "").otherwise(F.col(name)).alias(name)
        for name in ("exchange", "symbol")
    ]
    identifiers = checkpoint(
        quotes.select(*LISTING_KEYS, "alt_id")
        .distinct()
        .withColumn("node", F.struct("isin", *node_fields))
    )

    join_keys = ["exchange", "kind", "key"]
    node_keys = identifiers.unpivot(
        ["node", "exchange"], ["symbol", "alt_id"], "kind", "key"
    ).filter(F.col("key").isNotNull())
    shared_keys = (
        node_keys.groupBy(*join_keys)
        .agg(F.min("node").alias("b"), F.max("node").alias("last"))
        .filter("b != last")
    )
    roots = find_connected_components(
        lookup_join(node_keys, shared_keys, join_keys, "inner").select(
            F.col("node").alias("a"), "b"
        )
    )

    listings = identifiers.drop("alt_id").distinct().join(roots, "node", "left")
    members = listings.select(
        *LISTING_KEYS, F.coalesce("root", "node").alias("component")
    )
    min_listing = F.min(
        F.struct(
            *(F.col(name.removeprefix("root_")).alias(name) for name in SECURITY_KEYS)
        )
    )
    components = members.groupBy("component").agg(
        min_listing.alias("least"), F.count("*").alias("n_listings")
    )
    return lookup_join(members, components, ["component"], "inner").select(
        *LISTING_KEYS, "least.*", "n_listings"
    )


def find_security_surges(
    quotes: DataFrame,
    members: DataFrame,
    day: date,
    screen: PeriodSurge = QUARTERLY_SURGE,
) -> DataFrame:
    """Apply a screen's traded-value thresholds per security; ``members`` is the output of ``group_into_securities``.

    Price conditions are skipped because a security has no single close.
    """
    is_current_period = F.col("date") >= period_start(day, screen.unit)
    value = F.coalesce(traded_value(), F.lit(0))
    listing_totals = (
        quotes.filter(F.col("date").between(screen.window_start(day), day))
        .groupBy(*LISTING_KEYS)
        .agg(
            F.sum(F.when(is_current_period, value)).alias("value"),
            F.sum(F.when(~is_current_period, value)).alias("value_lag"),
        )
    )
    return (
        listing_totals.join(members, list(LISTING_KEYS))
        .groupBy(*SECURITY_KEYS)
        .agg(
            F.count("*").alias("n_listings"),
            F.sum("value").alias("value"),
            F.sum("value_lag").alias("value_lag"),
        )
        .filter(screen.value_surged(F.col("value"), F.col("value_lag")))
    )
