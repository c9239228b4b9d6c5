"""Analyses for evaluating screen thresholds and exchange preferences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotesieve.functions.prices import listing_window, safe_divide, traded_value
from quotesieve.markets import BSE, NSE
from quotesieve.operators.identifiers import filter_complete_listing_keys
from quotesieve.schemas import LISTING_KEYS, PRICE
from quotesieve.session import checkpoint


def sweep_thresholds(
    stats: DataFrame,
    ratios: Sequence[int] = (2, 3, 4, 5),
    floors: Sequence[int] = (500_000, 2_000_000, 6_000_000, 20_000_000),
) -> DataFrame:
    """Count the listings that surge, and those that also close higher, per period and ``(ratio, floor)`` pair.

    ``stats`` must contain period totals with their lag columns.
    """
    value = F.col("value")
    is_surge = (value > F.col("value_lag") * F.col("ratio")) & (
        value > F.col("value_floor")
    )
    return (
        stats.filter(F.col("value_lag").isNotNull())
        .withColumn("ratio", F.explode(F.lit(list(ratios))))
        .withColumn("value_floor", F.explode(F.lit(list(floors)).cast("array<bigint>")))
        .groupBy("period", "ratio", "value_floor")
        .agg(
            F.count("*").alias("n_compared"),
            F.count_if(is_surge).alias("n_hits"),
            F.count_if(is_surge & (F.col("close") > F.col("close_lag"))).alias(
                "n_rising"
            ),
        )
    )


def compute_forward_returns(
    alerts: DataFrame, quotes: DataFrame, horizons: Sequence[int] = (5, 20, 60)
) -> DataFrame:
    """Return each alert's latest close as of its run date and the growth ratio of that close over each horizon.

    Horizons count only days with a positive close. The as-of join unions alerts with their listing's daily prices
    and forward-fills the preceding entry, so it is linear in both inputs.
    """
    alert_dates = (
        filter_complete_listing_keys(alerts)
        .select(*LISTING_KEYS, F.col("run_date").alias("date"))
        .distinct()
    )
    prices = (
        quotes.filter(F.col("close") > 0)
        .groupBy(*LISTING_KEYS, "date")
        .agg(F.max("close").alias("close"))
        .join(alert_dates.select(*LISTING_KEYS), list(LISTING_KEYS), "left_semi")
    )
    is_alert = F.col("close").isNull()
    timeline = prices.unionByName(alert_dates, allowMissingColumns=True).withColumn(
        "is_alert", is_alert
    )

    window = listing_window().orderBy("date", "is_alert")
    forward_prices = [
        F.expr(f"lead(close, {n}) IGNORE NULLS").over(window).alias(f"after_{n}")
        for n in horizons
    ]
    entry = F.struct("date", "close", *forward_prices)
    forward_fill_window = window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        timeline.withColumn("entry", F.when(~is_alert, entry))
        .withColumn(
            "entry", F.last("entry", ignorenulls=True).over(forward_fill_window)
        )
        .filter("is_alert")
        .select(
            F.col("date").alias("run_date"),
            *LISTING_KEYS,
            F.col("entry.date").alias("entry_date"),
            F.col("entry.close").alias("entry_close"),
            *(
                safe_divide(F.col(f"entry.after_{n}"), F.col("entry.close")).alias(
                    f"growth_{n}"
                )
                for n in horizons
            ),
        )
    )


def rank_most_traded(totals: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each period's ``top_n`` securities by traded value across exchanges, with their share of the total."""
    aggs = F.count("*").alias("n_listings"), F.sum("value").alias("value")
    isin_totals = checkpoint(totals.groupBy("period", "isin").agg(*aggs))
    # Safe to broadcast: one row per calendar period.
    period_totals = F.broadcast(
        isin_totals.groupBy("period").agg(F.sum("value").alias("whole"))
    )
    # Spark also applies the row_number limit before the shuffle, so no task receives a period's full set of rows.
    rank = F.row_number().over(
        Window.partitionBy("period").orderBy(F.desc("value"), "isin")
    )
    return (
        isin_totals.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(period_totals, "period")
        .withColumn("share", safe_divide(F.col("value"), F.col("whole")))
        .select("period", "place", "isin", "n_listings", "value", "share")
    )


def compare_exchanges(quotes: DataFrame) -> DataFrame:
    """Return NSE and BSE traded value and the maximum daily price gap per security and month with quotes on both."""
    aggs = []
    for exchange in (NSE, BSE):
        is_on_exchange = F.col("exchange") == exchange.name
        prefix = exchange.name.lower()
        aggs.append(
            F.sum(F.when(is_on_exchange, F.coalesce(traded_value(), F.lit(0)))).alias(
                f"{prefix}_value"
            )
        )
        aggs.append(
            F.max(F.when(is_on_exchange & (F.col("close") > 0), F.col("close"))).alias(
                f"{prefix}_price"
            )
        )
    daily = (
        quotes.filter(F.col("exchange").isin(NSE.name, BSE.name))
        .groupBy("isin", "date")
        .agg(*aggs)
    )
    price_gap = F.abs(F.col("nse_price") - F.col("bse_price"))
    return (
        daily.groupBy("isin", F.trunc("date", "month").alias("period"))
        .agg(
            F.sum("nse_value").alias("nse_value"),
            F.sum("bse_value").alias("bse_value"),
            F.count(price_gap).cast("int").alias("n_shared_days"),
            F.max(price_gap.cast(PRICE)).alias("max_gap"),
        )
        .dropna(subset=["nse_value", "bse_value"])
        .withColumn(
            "main_exchange",
            F.when(F.col("bse_value") > F.col("nse_value"), BSE.name).otherwise(
                NSE.name
            ),
        )
    )
