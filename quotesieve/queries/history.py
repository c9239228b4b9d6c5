"""Queries that repair, inspect and profile the price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.markets import PLACEHOLDER_ISIN
from quotesieve.operators import (
    identifiers,
    inspection,
    lineage,
    sketches,
    symbols,
    turnover,
)
from quotesieve.operators.calendar import distinct_exchange_days
from quotesieve.operators.history import PriceHistory
from quotesieve.operators.periods import compute_period_stats, reconcile_values
from quotesieve.plans.history import export_history, repair_history
from quotesieve.queries import SCREEN_DAY
from quotesieve.schemas import LONG, record
from quotesieve.session import create_literal_df, new_scratch_path
from quotesieve.sources.checked_write import WriteResult
from quotesieve.sources.quote_index import QuoteIndex
from quotesieve.sources.tables import Tables


def open_history(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> PriceHistory:
    """Load the stored quotes in ``data_dir`` as a ``PriceHistory``, optionally only up to ``as_of``."""
    return PriceHistory(Tables(spark, data_dir)["stored_quotes"], as_of)


def _write_repaired_history(spark: SparkSession, data_dir: str) -> WriteResult:
    stored_quotes = Tables(spark, data_dir)["stored_quotes"].drop(
        "year", "month", "day", "ym"
    )
    return repair_history(
        stored_quotes,
        new_scratch_path(spark, "repaired"),
        new_scratch_path(spark, "ambiguous-codes"),
    )


def repair_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored quotes, with legacy BSE rows mapped to their current symbol and ISIN."""
    return _write_repaired_history(spark, data_dir).rows


def repair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics collected while writing the repaired history: one row, or none if the store is empty."""
    metrics = _write_repaired_history(spark, data_dir).metrics
    schema = record(
        n_rows=LONG, n_unlisted=LONG, n_placeholder=LONG, n_without_code=LONG
    )
    return create_literal_df(
        spark, [tuple(metrics[name] for name in schema.names)], schema
    ).filter("n_rows > 0")


def scrip_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every BSE scrip code to its current symbol and ISIN, flagging ambiguous codes."""
    return open_history(spark, data_dir).crosswalk.entries


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repair outcome for each legacy scrip code."""
    history = open_history(spark, data_dir)
    return identifiers.audit_repair(history.stored, history.crosswalk)


def recover_unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover ISINs from other dates or the directory for the scrip codes that the repair leaves unmatched."""
    history = open_history(spark, data_dir)
    return identifiers.recover_scrip_codes(
        history.stored, history.crosswalk, Tables(spark, data_dir)["company_directory"]
    )


def export_sorted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the repaired history, with row numbers ordered by listing and date."""
    return export_history(
        Tables(spark, data_dir)["stored_quotes"], new_scratch_path(spark, "history")
    )


def listing_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's active date range and its successor symbol or ISIN."""
    return lineage.find_successors(open_history(spark, data_dir).listed())


def security_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listing to its security across exchanges, renames and ISIN changes."""
    return lineage.group_into_securities(open_history(spark, data_dir).listed())


def symbol_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that mapped to two ISINs at once, where a lookup by symbol may return the wrong security."""
    return symbols.find_symbol_overlaps(open_history(spark, data_dir).listed())


def listings_behind_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each alert to the listings that used its symbol on the alert date, flagging the intended listing."""
    alerts = Tables(spark, data_dir)["alert_history"]
    return symbols.listings_behind_alerts(
        alerts, open_history(spark, data_dir).listed()
    )


def gap_stand_ins(
    spark: SparkSession, data_dir: str, min_missed: int = 20
) -> DataFrame:
    """Find the other listings that used a listing's symbol during each of its long trading gaps."""
    return symbols.find_substitute_listings(
        listing_gaps(spark, data_dir, min_missed),
        open_history(spark, data_dir).listed(),
    )


def lookup_quotes(
    spark: SparkSession, data_dir: str, year: int = 2024, quarter: int = 2
) -> DataFrame:
    """Return one quarter's daily quotes for the identifiers and symbols on the saved watchlist."""
    watchlist = Tables(spark, data_dir)["saved_watchlist"]
    return inspection.lookup_quotes(
        open_history(spark, data_dir).repaired(),
        identifiers=watchlist.select("isin"),
        symbols=watchlist.select("symbol"),
        year=year,
        quarter=quarter,
    )


def alerted_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the repaired history by identifier and look up all quotes for the latest watchlist's securities."""
    index = QuoteIndex.write(
        open_history(spark, data_dir).repaired(), new_scratch_path(spark, "quote-index")
    )
    alerts = Tables(spark, data_dir)["alert_history"]
    latest_alerts = alerts.filter(
        F.col("run_date") == alerts.agg(F.max("run_date")).scalar()
    )
    return index.lookup(
        latest_alerts.filter(F.col("isin") != PLACEHOLDER_ISIN).select("isin"),
        latest_alerts.select("symbol"),
    )


def distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ISINs for each symbol on the saved watchlist."""
    tables = Tables(spark, data_dir)
    return inspection.get_identifiers_by_symbol(
        tables["stored_quotes"], tables["saved_watchlist"]
    )


def store_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and invalid rows per stored day."""
    return inspection.count_daily_quality_issues(
        Tables(spark, data_dir)["stored_quotes"]
    )


def listing_gaps(spark: SparkSession, data_dir: str, min_missed: int = 20) -> DataFrame:
    """Find long trading gaps, after which an apparent surge may only be a return to normal activity."""
    history = open_history(spark, data_dir)
    return inspection.find_trading_gaps(
        history.listed(), distinct_exchange_days(history.stored), min_missed
    )


def monthly_stats(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Compute value, volume and close per listing and month, with prior-month figures and month-over-month growth."""
    return compute_period_stats(open_history(spark, data_dir, as_of).listed(), "month")


def quarterly_stats(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Compute the ``monthly_stats`` metrics per quarter, showing how close each listing is to the quarterly screen."""
    return compute_period_stats(
        open_history(spark, data_dir, as_of).listed(), "quarter"
    )


def reconcile_value(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Compare each quarter's summed daily value with its last close multiplied by its total volume."""
    return reconcile_values(open_history(spark, data_dir, as_of).listed())


def sector_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded value by exchange, sector and month, including all subtotals."""
    return turnover.build_turnover_cube(
        open_history(spark, data_dir).repaired(),
        Tables(spark, data_dir)["company_directory"],
    )


def sector_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's monthly share of traded value and compare its growth with the market's."""
    directory = Tables(spark, data_dir)["company_directory"]
    return turnover.compute_sector_growth(
        open_history(spark, data_dir).repaired(), directory
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily traded value per exchange and month, for setting minimum value thresholds."""
    return sketches.estimate_value_quantiles(Tables(spark, data_dir)["stored_quotes"])


def approx_active_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct securities traded in each month, quarter and year."""
    return sketches.estimate_active_securities(open_history(spark, data_dir).repaired())


def approx_heavy_isins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ISINs that occur so frequently that they must be placeholders."""
    return sketches.find_frequent_isins(Tables(spark, data_dir)["stored_quotes"])
