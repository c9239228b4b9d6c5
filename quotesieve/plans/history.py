"""Jobs that export the full price history with repaired identifiers."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.markets import PLACEHOLDER_ISIN
from quotesieve.operators.history import PriceHistory
from quotesieve.operators.identifiers import filter_complete_listing_keys
from quotesieve.operators.ordering import add_global_row_number
from quotesieve.schemas import OHLCV_COLUMNS, LISTING_KEYS
from quotesieve.session import write_table
from quotesieve.sources.checked_write import WriteResult, write_checked

log = logging.getLogger(__name__)

# Spark pads file numbers to five digits, so more files than this would not sort by name.
_MAX_FILES = 100_000


def repair_history(
    stored_quotes: DataFrame, path: str, report_path: str
) -> WriteResult:
    """Write all stored quotes to ``path`` with their current identifiers and calendar ``quarter``.

    The write validates that the repair preserves the row count and a checksum of the quote values, and raises
    ``InvariantViolationError`` otherwise. It also counts the rows that the screens can't use or can't distinguish.
    Scrip codes that map to multiple identities are written to ``report_path``.
    """
    crosswalk = PriceHistory(stored_quotes).crosswalk
    if n_ambiguous := write_table(crosswalk.ambiguous_codes(), report_path).count():
        log.warning(
            "%d scrip codes have several identities and stay unrepaired; see %s",
            n_ambiguous,
            report_path,
        )
    invariants = {
        "n_rows": F.count("*"),
        "checksum": F.sum(F.hash("exchange", "date", *OHLCV_COLUMNS)),
    }
    metrics = {
        "n_unlisted": F.count_if(F.col("symbol").isNull() | F.col("isin").isNull()),
        "n_placeholder": F.count_if(F.col("isin") == PLACEHOLDER_ISIN),
        "n_without_code": F.count_if(F.col("alt_id").isNull()),
    }
    return write_checked(
        stored_quotes.withColumn("quarter", F.quarter("date")),
        crosswalk.repair,
        path,
        invariants,
        metrics,
    )


def export_history(stored_quotes: DataFrame, path: str) -> DataFrame:
    """Write the repaired history to Parquet with row numbers, sorted by listing and date in file name order."""
    # A unique ID as the last sort key lets range partitioning split even a huge run of identical rows.
    quotes_with_id = stored_quotes.withColumn("serial", F.monotonically_increasing_id())
    quotes = filter_complete_listing_keys(
        PriceHistory(stored_quotes).crosswalk.repair(quotes_with_id)
    ).select(*LISTING_KEYS, "date", *OHLCV_COLUMNS, "serial")
    n_files = min(
        max(
            stored_quotes.rdd.getNumPartitions(),
            stored_quotes.sparkSession.sparkContext.defaultParallelism,
        ),
        _MAX_FILES,
    )
    sort_keys = (
        *LISTING_KEYS,
        "date",
        "close",
        "volume",
        "open",
        "high",
        "low",
        "serial",
    )
    return write_table(
        add_global_row_number(quotes, *sort_keys, n_ranges=n_files).drop("serial"), path
    )
