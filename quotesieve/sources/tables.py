"""The read-only input folder: one Parquet file or folder per table, each with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from quotesieve import schemas
from quotesieve.session import create_literal_df
from quotesieve.sources.files import Location

TABLE_SCHEMAS = {
    "stored_quotes": schemas.QUOTES_SCHEMA,
    "day_files": schemas.DAY_FILES_SCHEMA,
    "raw_quotes": schemas.RAW_QUOTES_SCHEMA,
    "legacy_quotes": schemas.LEGACY_QUOTES_SCHEMA,
    "exchange_holidays": schemas.EXCHANGE_DAYS_SCHEMA,
    "alert_history": schemas.ALERTS_SCHEMA,
    "saved_watchlist": schemas.WATCHLIST_SCHEMA,
    "site_pages": schemas.PAGES_SCHEMA,
    "page_selectors": schemas.SELECTORS_SCHEMA,
    "company_links": schemas.LINKS_SCHEMA,
    "company_directory": schemas.DIRECTORY_SCHEMA,
    "search_results": schemas.SEARCH_RESULTS_SCHEMA,
    "file_answers": schemas.FILE_RESPONSES_SCHEMA,
    "site_answers": schemas.SITE_RESPONSES_SCHEMA,
}


class Tables:
    """Catalog of input tables. ``tables["name"]`` reads ``<folder>/name.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Location(spark, folder)

    def path(self, name: str) -> str:
        return str(self._folder / f"{name}.parquet")

    def __contains__(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).exists()

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def or_empty(self, name: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if it doesn't exist."""
        return (
            self[name]
            if name in self
            else create_literal_df(self.spark, [], TABLE_SCHEMAS[name])
        )

    def for_parsing(self, name: str) -> DataFrame:
        """Read a table of pages or files, repartitioning it if needed to use all cores.

        Spark splits scans by compressed size, which is a poor proxy for parsing cost. The table is shuffled only
        if it has fewer partitions than there are cores, and is then partitioned by its key (the first column).
        """
        df = self[name]
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores, df.columns[0])
            if df.rdd.getNumPartitions() < num_cores
            else df
        )
