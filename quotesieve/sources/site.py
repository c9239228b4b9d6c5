"""Readers for the saved snapshot of the finance site."""

from pyspark.sql import DataFrame, SparkSession

from quotesieve.markets import INDEX_URL
from quotesieve.operators.extraction import ExtractionRules
from quotesieve.operators.resolution import SiteSnapshot
from quotesieve.schemas import SELECTORS_SCHEMA
from quotesieve.sources.csv_files import read_csv_or_parquet
from quotesieve.sources.tables import Tables


def read_rules(spark: SparkSession, path: str) -> ExtractionRules:
    """Read extraction rules from a CSV or Parquet table with ``field`` and ``identifier`` columns."""
    return ExtractionRules.from_table(
        read_csv_or_parquet(spark, path, SELECTORS_SCHEMA)
    )


def read_site(
    tables: Tables,
    index_url: str = INDEX_URL,
    rules: ExtractionRules | None = None,
    pages: DataFrame | None = None,
) -> SiteSnapshot:
    """Read the input folder's site snapshot, applying any overrides. The directory and search results are optional."""
    return SiteSnapshot(
        pages=tables.for_parsing("site_pages") if pages is None else pages,
        directory=tables.or_empty("company_directory"),
        search_results=tables.or_empty("search_results"),
        rules=rules or ExtractionRules.from_table(tables["page_selectors"]),
        index_url=index_url,
    )
