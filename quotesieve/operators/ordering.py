"""Global row numbering without a single-partition window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.schemas import INT, LONG, record
from quotesieve.session import checkpoint, create_literal_df


def add_global_row_number(
    df: DataFrame, *sort_cols: Column | str, n_ranges: int | None = None
) -> DataFrame:
    """Sort ``df`` and prepend a consecutive, 1-based ``position`` column.

    Each range partition numbers its own rows and is offset by the row counts of the preceding partitions. Partition
    order is preserved, so output files are ordered too. Rows that tie on all ``sort_cols`` share a partition; append
    a tiebreaker column if that could cause skew. By default Spark chooses ``n_ranges``, the number of partitions.
    """
    sorted_df = (
        df.repartitionByRange(n_ranges, *sort_cols).sortWithinPartitions(*sort_cols)
        if n_ranges
        else df.sort(*sort_cols)
    )
    # Spark samples the range boundaries, so checkpoint to give the counts and the result the same partitioning.
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    offsets, next_position = [], 1
    for partition_id, first_id, n_rows in sorted(
        indexed_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets.append((partition_id, next_position - first_id))
        next_position += n_rows
    offsets_df = F.broadcast(
        create_literal_df(df.sparkSession, offsets, record(_range=INT, _shift=LONG))
    )
    position = (F.col("_id") + F.col("_shift")).alias("position")
    return indexed_df.join(offsets_df, "_range").select(position, *df.columns)
