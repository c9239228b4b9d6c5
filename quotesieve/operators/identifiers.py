"""Identifier repair across BSE's file layout change.

Old-layout BSE rows have the scrip code in ``isin``, a padded name in ``symbol`` and no ``alt_id``. Without repair,
every BSE listing would appear to start on the day of the change, and no screen could look back past it.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.dates import date_in
from quotesieve.functions.logic import is_true
from quotesieve.functions.numbers import clean_code
from quotesieve.functions.prices import total, traded_value
from quotesieve.markets import BSE
from quotesieve.operators.joins import can_broadcast, lookup_join
from quotesieve.operators.periods import add_rollup_columns
from quotesieve.session import checkpoint


class RowCountError(RuntimeError):
    """Raised when a step that must preserve the row count adds or drops rows."""


def is_old_layout() -> Column:
    """Return whether a stored quote is a BSE row from before the layout change."""
    return F.expr(f"exchange = '{BSE.name}' AND alt_id IS NULL")


def is_new_layout() -> Column:
    """Return whether a stored quote is a BSE row in the new layout, which has both a scrip code and an ISIN."""
    return F.expr(f"exchange = '{BSE.name}' AND alt_id IS NOT NULL")


def filter_complete_listing_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null symbol or ISIN, since Spark would otherwise group null keys together."""
    return df.filter("symbol IS NOT NULL AND isin IS NOT NULL")


@dataclass(frozen=True)
class Crosswalk:
    """Mapping from each BSE scrip code to its current symbol and ISIN.

    ``entries`` has one row per ``code``, with ``current_symbol``, ``current_isin`` and ``ambiguous``. A code is
    ambiguous, and maps to nulls, if it traded under multiple symbol/ISIN pairs. ``max_rows`` bounds the row count.
    """

    entries: DataFrame
    max_rows: int

    @classmethod
    def of_day(cls, stored: DataFrame, day: date | None, n_rows: int) -> "Crosswalk":
        """Build the crosswalk from the ``n_rows`` new-layout BSE rows on ``day``."""
        identifiers = F.struct("symbol", clean_code("isin").alias("isin"))
        entries = (
            stored.filter(is_new_layout() & date_in("date", [day] if day else []))
            .groupBy(clean_code("alt_id").alias("code"))
            .agg(
                F.min(identifiers).alias("least"), F.max(identifiers).alias("greatest")
            )
            .selectExpr(
                "code",
                "if(least = greatest, least.symbol, NULL) AS current_symbol",
                "if(least = greatest, least.isin, NULL) AS current_isin",
                "least != greatest AS ambiguous",
            )
        )
        return cls(entries, n_rows)

    def fixed(self) -> "Crosswalk":
        """Return a checkpointed copy, for jobs that use the crosswalk repeatedly."""
        return replace(self, entries=checkpoint(self.entries))

    def ambiguous_codes(self) -> DataFrame:
        """Return the codes whose old-layout rows can't be repaired because they have multiple symbol/ISIN pairs."""
        return self.entries.filter("ambiguous").select("code")

    def repair(self, stored: DataFrame) -> DataFrame:
        """Set ``alt_id`` to the scrip code on old-layout rows and fill in the current symbol and ISIN, null if unknown.

        All rows and columns are preserved. Only old-layout rows are shuffled, and only if the crosswalk is too large
        to broadcast.
        """
        is_old = is_old_layout()
        keyed_df = stored.withColumn("code", F.when(is_old, clean_code("isin")))
        if can_broadcast(self.entries, self.max_rows):
            joined_df = keyed_df.join(F.broadcast(self.entries), "code", "left")
        else:
            has_code = is_old & F.col("isin").isNotNull()
            joined_old_df = lookup_join(
                keyed_df.filter(has_code), self.entries, ["code"]
            )
            joined_df = joined_old_df.unionByName(
                keyed_df.filter(~is_true(has_code)), allowMissingColumns=True
            )
        identifiers = {
            "symbol": F.when(is_old, joined_df["current_symbol"]).otherwise(
                joined_df["symbol"]
            ),
            "isin": F.when(is_old, joined_df["current_isin"]).otherwise(
                clean_code("isin")
            ),
            "alt_id": F.coalesce(clean_code("alt_id"), "code"),
        }
        return joined_df.withColumns(identifiers).selectExpr(*stored.columns)


def require_same_row_count(before: DataFrame, after: DataFrame) -> None:
    """Raise ``RowCountError`` unless both DataFrames represent the same number of quotes, whether raw or rolled up."""
    signed_counts = (
        add_rollup_columns(before)
        .selectExpr("-n_rows AS sign")
        .union(add_rollup_columns(after).select("n_rows"))
    )
    delta = signed_counts.agg(total("sign")).first()[0]
    if delta:
        raise RowCountError(
            f"identifier repair changed the number of rows by {delta:+d}"
        )


def audit_repair(stored: DataFrame, crosswalk: Crosswalk) -> DataFrame:
    """Report each old scrip code's outcome (repaired, unmatched or ambiguous), row count, date range and value."""
    code_stats = (
        stored.filter(is_old_layout() & F.col("isin").isNotNull())
        .groupBy(clean_code("isin").alias("code"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            total(traded_value()).alias("value"),
        )
    )
    ambiguous = F.col("ambiguous")
    return code_stats.join(crosswalk.entries, "code", "left").select(
        "code",
        F.when(ambiguous.isNull(), "unmatched")
        .when(ambiguous, "ambiguous")
        .otherwise("repaired")
        .alias("outcome"),
        F.col("current_symbol").alias("symbol"),
        F.col("current_isin").alias("isin"),
        "n_rows",
        "first_date",
        "last_date",
        "value",
    )


def recover_scrip_codes(
    stored: DataFrame, crosswalk: Crosswalk, directory: DataFrame
) -> DataFrame:
    """Find an ISIN for each unrepaired code, using its latest quoted ISIN and falling back to the directory."""
    unrepaired_codes = (
        audit_repair(stored, crosswalk)
        .filter(F.col("outcome") != "repaired")
        .select("code", "n_rows")
    )
    quoted_isins = (
        stored.filter(is_new_layout() & F.col("isin").isNotNull())
        .groupBy("alt_id", "isin")
        .agg(F.max("date").alias("date"))
        .groupBy(clean_code("alt_id").alias("code"))
        .agg(
            F.max(F.struct("date", clean_code("isin").alias("isin")))["isin"].alias(
                "quoted"
            )
        )
    )
    directory_isins = (
        directory.filter(F.col("isin").isNotNull())
        .select("name", "isin", F.inline("attrs"))
        .filter(F.col("label") == "bse")
        .groupBy(F.col("value").alias("code"))
        .agg(F.max_by("isin", "name").alias("listed"))
    )
    source = (
        F.when(F.col("quoted").isNotNull(), "quotes")
        .when(F.col("listed").isNotNull(), "directory")
        .otherwise("none")
    )
    return (
        unrepaired_codes.join(quoted_isins, "code", "left")
        .join(directory_isins, "code", "left")
        .select(
            "code",
            F.coalesce("quoted", "listed").alias("isin"),
            source.alias("source"),
            "n_rows",
        )
    )
