"""Materialize intermediate results as tables in the shared scratch directory so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from quotesieve.session import new_scratch_path
from quotesieve.sources.files import Location

Materializer = Callable[[DataFrame], DataFrame]


def _write_and_reload(rows: DataFrame, path: str, **options) -> DataFrame:
    rows.write.options(**options).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_table(rows: DataFrame, purpose: str, **options) -> DataFrame:
    """Materialize ``rows`` as a table that lasts until the application ends. ``options`` are passed to the writer."""
    return _write_and_reload(
        rows, new_scratch_path(rows.sparkSession, purpose), **options
    )


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a temporary directory, which is deleted on exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    table_ids = count()
    try:
        yield lambda rows: _write_and_reload(rows, f"{scratch_dir}/{next(table_ids)}")
    finally:
        Location(spark, scratch_dir).remove()
