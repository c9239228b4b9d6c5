"""Helpers for distributing groups of rows across Spark tasks and building the Arrow tables that the tasks return."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import quotesieve

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(quotesieve)

# Each group is a few MB, so a task's input is about the same size as that of a file scan task.
_GROUPS_PER_TASK = 32
_MAX_TASKS = 200_000


def make_table_factory(schema: StructType) -> Callable[..., pa.Table]:
    """Return a function that builds an Arrow table of ``schema`` from column lists or arrays (empty if given none)."""
    arrow_schema = to_arrow_schema(schema)
    return lambda *columns: (
        pa.table(list(columns), schema=arrow_schema)
        if columns
        else arrow_schema.empty_table()
    )


def releasing(step: Callable) -> Callable:
    """Wrap ``step`` to release unused Arrow memory after each call. Arrow's pool would otherwise keep it from NumPy."""

    @wraps(step)
    def wrapper(*args):
        result = step(*args)
        pa.default_memory_pool().release_unused()
        return result

    return wrapper


@contextmanager
def sent_to_tasks[T](spark: SparkSession, value: T) -> Iterator[Callable[[], T]]:
    """Broadcast ``value`` for the duration of the context and yield a function that deserializes a copy in a task.

    A plain broadcast pickles classes by reference, which executors without this package can't resolve.
    """
    broadcast_var = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    try:
        yield lambda: pickle.loads(broadcast_var.value)
    finally:
        broadcast_var.destroy()


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(df: DataFrame, n_groups: int) -> int:
    """Return the shuffle partition count, raised if tasks would get too many groups and capped at ``n_groups``.

    This keeps task inputs, and the work recomputed after an executor loss, small even on an untuned cluster.
    """
    min_partitions = min(math.ceil(n_groups / _GROUPS_PER_TASK), _MAX_TASKS)
    return min(n_groups, max(get_shuffle_partitions(df), min_partitions))


def group_round_robin(
    df: DataFrame, key: str, group_index: Column, n_groups: int
) -> GroupedData:
    """Group by ``key`` and assign the groups to partitions round-robin by ``group_index``.

    With only a few large groups per partition, hash partitioning would give some tasks several times the work of others.
    """
    n_partitions = choose_partition_count(df, n_groups)
    with_partition_id = df.withColumn(
        "turn", F.pmod(group_index, F.lit(n_partitions)).cast("int")
    )
    return with_partition_id.repartitionById(n_partitions, "turn").groupBy("turn", key)
