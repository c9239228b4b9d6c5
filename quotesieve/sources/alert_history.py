"""Saved watchlists, which serve as both the screens' output and the history of previously reported alerts."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.schemas import ALERTS_SCHEMA, WATCHLIST_SCHEMA
from quotesieve.sources.csv_files import read_csv_or_parquet
from quotesieve.sources.partitioned import PartitionedTable


class AlertHistory:
    """A Parquet table of alerts, partitioned by run date. A missing folder is treated as an empty history."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = PartitionedTable(spark, root, ALERTS_SCHEMA, ["run_date"])

    def read(self, run_dates: Collection[date] | None = None) -> DataFrame:
        """Read the alerts for ``run_dates``, or all alerts by default."""
        return self._table.read(run_dates)

    def watchlist(self, day: date) -> DataFrame:
        """Read the watchlist saved for ``day``."""
        return self.read([day]).drop("run_date")

    def save(self, alerts: DataFrame, run_dates: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in ``alerts``, and truncate any others listed in ``run_dates``."""
        self._table.replace(alerts, covering={(day,) for day in run_dates})

    def save_watchlist(self, watchlist: DataFrame, day: date) -> None:
        """Overwrite the partition for ``day`` with ``watchlist``, even if the watchlist is empty."""
        self._table.replace(
            watchlist.withColumn("run_date", F.lit(day)),
            covering={(day,)},
            clustered=True,
        )


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read a single, possibly hand-edited, watchlist from Parquet or CSV."""
    return read_csv_or_parquet(spark, path, WATCHLIST_SCHEMA)
