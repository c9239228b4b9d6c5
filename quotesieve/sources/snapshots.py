"""A versioned table that can be safely overwritten with data derived from its own current version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotesieve.session import create_literal_df
from quotesieve.sources.files import Location

_VERSION_MARKER = "_VERSION_"


class SnapshotTable:
    """A table whose versions alternate between two folders and are committed by writing a marker file.

    The current version stays intact while the next is written, and at most two versions are retained.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self._spark = spark
        self._schema = schema
        self._folders = [Location(spark, root) / name for name in ("even", "odd")]

    def version(self) -> int:
        """Return the current zero-based version number, or -1 if no version has been committed."""
        markers = [
            name
            for folder in self._folders
            for name in folder.names()
            if name.startswith(_VERSION_MARKER)
        ]
        return max(
            (int(name.removeprefix(_VERSION_MARKER)) for name in markers), default=-1
        )

    def read(self) -> DataFrame:
        """Read the current version, or an empty DataFrame if none exists. The result stays valid for one more write."""
        version = self.version()
        if version < 0:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            str(self._folders[version % 2])
        )

    def write(self, df: DataFrame) -> None:
        """Write and commit ``df`` as the next version."""
        version = self.version() + 1
        folder = self._folders[version % 2]
        df.select(*self._schema.names).write.mode("overwrite").parquet(str(folder))
        (folder / f"{_VERSION_MARKER}{version}").write_text()
