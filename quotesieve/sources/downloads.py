"""Storage for downloaded pages and day files. Both are combined on read with those in the input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.operators.joins import filter_by_keys
from quotesieve.schemas import DAY_FILES_SCHEMA, INT, STRING, record
from quotesieve.sources.page_archive import PageArchive
from quotesieve.sources.partitioned import PartitionedTable

_LOG_SCHEMA = record(*DAY_FILES_SCHEMA, try_no=INT, fault=STRING, run=INT)


class PageCache:
    """Read-only ``input_pages`` overlaid with the fetched pages stored under ``root``, with one row per URL."""

    def __init__(self, input_pages: DataFrame, root: str):
        self._given = input_pages
        self._fetched = PageArchive(input_pages.sparkSession, root)

    def read(self) -> DataFrame:
        if self._fetched.is_empty():
            return self._given
        fetched_df = self._fetched.read()
        return filter_by_keys(
            self._given, fetched_df.select("url"), "left_anti"
        ).unionByName(fetched_df)

    def store(self, pages: DataFrame) -> None:
        """Upsert pages by URL. URLs must be unique within ``pages``."""
        self._fetched.append(pages)


class DownloadLog:
    """A log of day file download attempts and their content, partitioned by run, that extends ``input_attempts``."""

    def __init__(
        self, spark: SparkSession, root: str, input_attempts: DataFrame | None = None
    ):
        self._table = PartitionedTable(spark, root, _LOG_SCHEMA, ["run"])
        self._given = input_attempts

    def read(self) -> DataFrame:
        """Read the logged attempts, each with its ``try_no`` and, if it is unreadable, its ``fault``."""
        return self._table.read().drop("run")

    def day_files(self) -> DataFrame:
        """Return the union of input and logged attempts, ready for loading."""
        logged_df = self.read().select(*DAY_FILES_SCHEMA.names)
        return logged_df if self._given is None else self._given.unionByName(logged_df)

    def append(self, attempts: DataFrame) -> None:
        """Append one run's attempts, assigning each a new unique file ID."""
        first_id = (self.day_files().agg(F.max("file_id")).first()[0] or 0) + 1
        run_id = max((number for (number,) in self._table.partitions()), default=0) + 1
        id_columns = {
            "file_id": first_id + F.monotonically_increasing_id(),
            "run": F.lit(run_id),
        }
        self._table.replace(attempts.withColumns(id_columns), clustered=True)
