"""Price history indexed for selective lookups by security.

The quote store is partitioned by day, so a security's history spans every partition. This index clusters rows by
security, which lets the Parquet reader skip irrelevant row groups.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.functions.logic import any_of
from quotesieve.operators.inspection import LookupValues, lookup_quotes
from quotesieve.schemas import OHLCV_COLUMNS, LISTING_KEYS, QUOTES_SCHEMA, record

INDEX_SCHEMA = record(
    *(QUOTES_SCHEMA[name] for name in (*LISTING_KEYS, "alt_id", "date", *OHLCV_COLUMNS))
)
ROWS_PER_GROUP = 20_000
# Pushing down more values would bloat the query plan and match most row groups anyway.
MAX_PUSHED_VALUES = 1000
_IDENTIFIER_COLUMNS = ("isin", "alt_id", "symbol")


class QuoteIndex:
    """Repaired quotes stored as Parquet, globally sorted by ISIN.

    A row group is skipped if its ISIN min/max statistics, dictionaries or Bloom filters exclude all lookup values.
    Parquet writes a Bloom filter only when a row group has too many values for a dictionary, which prunes equally well.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.quotes = spark.read.schema(INDEX_SCHEMA).parquet(str(path))

    @classmethod
    def write(
        cls, quotes: DataFrame, path: str, rows_per_group: int = ROWS_PER_GROUP
    ) -> Self:
        """Overwrite the index at ``path``. Also sorts by listing and date to avoid skew from placeholder ISINs."""
        options = {
            "parquet.block.row.count.limit": rows_per_group,
            "parquet.page.row.count.limit": 1000,
        }
        for column in _IDENTIFIER_COLUMNS:
            options[f"parquet.bloom.filter.enabled#{column}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{column}"] = rows_per_group
        sorted_df = quotes.select(*INDEX_SCHEMA.names).sort(
            "isin", "symbol", "exchange", "alt_id", "date"
        )
        sorted_df.write.options(**options).mode("overwrite").parquet(str(path))
        return cls(quotes.sparkSession, path)

    def lookup(
        self, identifiers: LookupValues = (), symbols: LookupValues = (), **period
    ) -> DataFrame:
        """Return quotes whose ISIN or exchange code is in ``identifiers``, or whose symbol is in ``symbols``.

        ``period`` accepts ``since``, ``year`` and ``quarter``, as in :func:`lookup_quotes`. Up to ``MAX_PUSHED_VALUES``
        values are pushed down to the reader. Larger lookups fall back to a full scan and join, with the same result.
        """
        id_values = _values(identifiers)
        symbol_values = _values(symbols)
        if len(id_values) + len(symbol_values) > MAX_PUSHED_VALUES:
            return lookup_quotes(
                self.quotes, identifiers=identifiers, symbols=symbols, **period
            )
        values_by_column = dict(
            zip(_IDENTIFIER_COLUMNS, (id_values, id_values, symbol_values), strict=True)
        )
        predicate = any_of(
            F.col(column).isin(values)
            for column, values in values_by_column.items()
            if values
        )
        return lookup_quotes(self.quotes.filter(predicate), **period)


def _values(values: LookupValues) -> Sequence[str]:
    """Return the distinct non-null values. From a DataFrame, collect only enough to detect exceeding the limit."""
    if isinstance(values, DataFrame):
        values = [
            value for (value,) in values.dropna().distinct().take(MAX_PUSHED_VALUES + 1)
        ]
    return sorted(set(values) - {None})
