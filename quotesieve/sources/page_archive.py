"""Page storage bucketed by URL, so joins and aggregations on URL don't shuffle the pages."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.schemas import INT, PAGES_SCHEMA, record
from quotesieve.session import create_literal_df
from quotesieve.sources.files import Location

BUCKETS_KEY = "spark.quotesieve.buckets"
_ARCHIVE_SCHEMA = record(*PAGES_SCHEMA, version=INT)
_BUCKET_DIR_PREFIX = "buckets-"


class PageArchive:
    """An append-only, bucketed Parquet table under ``root``. Reads return the latest version of each URL.

    A new archive takes its bucket count from the ``BUCKETS_KEY`` setting, defaulting to the number of shuffle
    partitions; aim for about 1 GB per bucket. Spark stores the count in its catalog, which may not outlive the session,
    so it is also encoded in the folder name and the table is re-registered on use. To rebucket or to drop superseded
    pages, ``append`` the output of ``read`` to a new archive. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, root = spark, Location(spark, root).qualified()
        configured_buckets = spark.conf.get(
            BUCKETS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
        )
        name = next(
            (name for name in root.names() if name.startswith(_BUCKET_DIR_PREFIX)),
            f"{_BUCKET_DIR_PREFIX}{configured_buckets}",
        )
        self.n_buckets = int(name.removeprefix(_BUCKET_DIR_PREFIX))
        self._folder = root / name

    def is_empty(self) -> bool:
        return not any(name.endswith(".parquet") for name in self._folder.names())

    def read(self) -> DataFrame:
        """Return the latest page for each URL. Deduplication needs no shuffle and preserves the bucketing."""
        if self.is_empty():
            return create_literal_df(self._spark, [], PAGES_SCHEMA)
        stored_df = self._spark.table(self._register())
        by_url = stored_df.groupBy(F.col("url").alias("renewed"))
        versions_df = by_url.agg(
            F.max("version").alias("last"), F.count("*").alias("n")
        )
        is_superseded = (F.col("url") == F.col("renewed")) & (
            F.col("version") < F.col("last")
        )
        # A shuffled hash join against the URLs with multiple versions avoids sorting each bucket's pages.
        return stored_df.join(
            versions_df.filter("n > 1").hint("shuffle_hash"), is_superseded, "left_anti"
        ).drop("version")

    def dealt_alike(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by ``url`` to match the bucketing, so joining with it doesn't shuffle the pages."""
        return df.repartition(self.n_buckets, "url")

    def append(self, pages: DataFrame) -> None:
        """Upsert pages by appending a new version, without rewriting existing data. URLs must be unique in ``pages``."""
        table = self._register()
        version = (self._spark.table(table).agg(F.max("version")).first()[0] or 0) + 1
        versioned_df = self.dealt_alike(
            pages.select(*PAGES_SCHEMA.names, F.lit(version).alias("version"))
        )
        versioned_df.write.bucketBy(self.n_buckets, "url").sortBy("url").saveAsTable(
            table, "parquet", "append"
        )

    def _register(self) -> str:
        """Register the folder as a table in the session catalog, refresh its file listing and return the table name."""
        folder = str(self._folder)
        table = f"pages_{sha256(folder.encode()).hexdigest()[:32]}"
        escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
        self._folder.make_folder()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_ARCHIVE_SCHEMA.toDDL()}) USING parquet "
            f"CLUSTERED BY (url) SORTED BY (url) INTO {self.n_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        self._spark.catalog.refreshTable(table)
        return table
