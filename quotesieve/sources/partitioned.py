"""A Parquet table with Hive-style ``key=value`` partitions, updated by dynamic partition overwrite."""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from quotesieve.schemas import DATE, STRING
from quotesieve.session import checkpoint, create_literal_df
from quotesieve.sources.files import Location

# The partition value Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _parse_partition_value(text: str, data_type: DataType) -> str | date | int:
    if data_type == STRING:
        return "" if text == _HIVE_DEFAULT_PARTITION else unquote(text)
    return date.fromisoformat(text) if data_type == DATE else int(text)


class PartitionedTable:
    """A table under ``root``, partitioned by the non-null columns ``keys``. A missing folder is an empty table.

    If ``order`` is given, each file is sorted by those columns so that filters on them can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._root = Location(spark, root)
        self._schema = schema
        self._keys, self._order = list(keys), order

    def partitions(self) -> dict[tuple, Location]:
        """Return each partition's folder, keyed by partition values, without opening any data files."""
        folders = {(): self._root}
        for key in self._keys:
            prefix, data_type = f"{key}=", self._schema[key].dataType
            folders = {
                (
                    *values,
                    _parse_partition_value(name.removeprefix(prefix), data_type),
                ): folder
                / name
                for values, folder in folders.items()
                for name in folder.names()
                if name.startswith(prefix)
            }
        return folders

    def read(self, partition_values: Collection[date | int] | None = None) -> DataFrame:
        """Read the table with the declared schema and column order.

        ``partition_values`` filters on the first partition key. Other partitions are pruned before file listing.
        """
        prefix = f"{self._keys[0]}="
        names = {name for name in self._root.names() if name.startswith(prefix)}
        if partition_values is not None:
            names &= {f"{prefix}{value}" for value in partition_values}
        return self._scan(
            [self._root]
            if names and partition_values is None
            else [self._root / name for name in sorted(names)]
        )

    def read_partitions(self, predicate: Callable[[tuple], bool]) -> DataFrame:
        """Read the partitions whose values satisfy ``predicate``. The others are pruned before file listing."""
        folders = self.partitions()
        selected = [folder for key, folder in folders.items() if predicate(key)]
        # Spark checks every input path, so passing all partition folders takes twice as long as passing the root.
        return self._scan(
            [self._root] if 0 < len(selected) == len(folders) else selected
        )

    def _scan(self, folders: Sequence[Location]) -> DataFrame:
        if not folders:
            return create_literal_df(self._spark, [], self._schema)
        df = (
            self._spark.read.schema(self._schema)
            .option("basePath", str(self._root))
            .parquet(*map(str, folders))
        )
        string_keys = {
            key: F.coalesce(key, F.lit(""))
            for key in self._keys
            if self._schema[key].dataType == STRING
        }
        return df.withColumns(string_keys).select(*self._schema.names)

    def replace(
        self, rows: DataFrame, covering: Collection[tuple] = (), clustered: bool = False
    ) -> set[tuple]:
        """Overwrite the partitions in ``rows``. Truncate and return any other existing partitions in ``covering``.

        Spark stages the files and swaps each folder in when the job commits, so a partition never mixes old and
        new rows, and the write is idempotent.

        Rows are rebalanced first, which gives small partitions one file each and splits large ones across
        tasks. Set ``clustered`` to skip that shuffle when each task is known to hold only a few distinct keys.
        """
        rows = rows.select(*self._schema.names)
        stale_partitions = (
            {
                key: folder
                for key, folder in self.partitions().items()
                if key in covering
            }
            if covering
            else {}
        )
        if stale_partitions:
            rows = checkpoint(rows)
            for partition_values in rows.select(*self._keys).distinct().collect():
                stale_partitions.pop(tuple(partition_values), None)

        clustered_df = rows if clustered else rows.hint("rebalance", *self._keys)
        sorted_df = (
            clustered_df.sortWithinPartitions(*self._keys, *self._order)
            if self._order
            else clustered_df
        )
        writer = sorted_df.write.partitionBy(*self._keys)
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            str(self._root)
        )
        for folder in stale_partitions.values():
            rows.drop(*self._keys).limit(0).write.mode("overwrite").parquet(str(folder))
        return set(stale_partitions)
