"""Wrappers for running Python in Spark tasks: a scalar UDF and a partition mapper, both using Arrow batches.

Python is used only where Spark has no built-in support: ZIP archives, malformed CSV and HTML, and downloads.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import quotesieve

# Pickle helpers by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(quotesieve)


def _iter_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    """Convert Arrow columns to Python rows lazily, since a single value may be an entire document."""
    return (tuple(value.as_py() for value in row) for row in zip(*columns, strict=True))


def column_function(func: Callable, return_type: DataType) -> Callable[..., Column]:
    """Wrap a row-level Python function as an Arrow UDF."""
    arrow_type = to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([func(*row) for row in _iter_rows(columns)], arrow_type)

    # Mark as nondeterministic, or predicate pushdown would duplicate the UDF call and read each document twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
    batch_size: int = 10_000,
) -> DataFrame:
    """Stream each partition's rows through a generator, buffering at most ``batch_size`` output rows at a time."""
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(
            func(row for batch in batches for row in _iter_rows(batch.columns))
        )
        while chunk := list(islice(results, batch_size)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return df.mapInArrow(apply, schema)
