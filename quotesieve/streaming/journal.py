"""A per-batch log of rows, from which a job recomputes the affected part of its output table.

Updating a table in place would double-count a batch that Spark replays after a restart. A replayed batch just
overwrites its journal entry, so deriving a table from the journal is idempotent.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotesieve.schemas import LONG, record
from quotesieve.sources.partitioned import PartitionedTable


class Journal:
    """A table partitioned by date and then by ``batch``, so one date can be read without listing the others."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str):
        self._table = PartitionedTable(
            spark, root, record(*schema, batch=LONG), [key, "batch"]
        )

    def record(self, rows: DataFrame, batch_id: int, clustered: bool = False) -> None:
        """Overwrite the batch's entry with ``rows``. Set ``clustered`` if they are still in input file order."""
        self._table.replace(
            rows.withColumn("batch", F.lit(batch_id)), clustered=clustered
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the entries for ``dates`` (default: all), including the ``batch`` column."""
        return self._table.read(dates)
