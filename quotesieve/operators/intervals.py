"""Point-in-interval and interval overlap joins.

A plain Spark join would compare every pair of rows with the same key. These joins compare rows only within time bins,
and each pair in at most one bin, so the result needs no deduplication. Bins come in several widths, and each interval
uses the smallest that is at least its length. It therefore spans at most two bins, and there is no bin size to tune.

Interval bounds are inclusive and may be dates, timestamps or integers. An interval with a null bound, or that ends
before it starts, is empty. Null keys never match. Apart from the join keys, the two sides must not share column names.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.operators.joins import TILE_ROWS, tiled_join
from quotesieve.schemas import DATE, LONG, TIMESTAMP
from quotesieve.session import checkpoint

BIN_KEYS = ["bin_width", "bin_start"]
# Names of an interval's start and end columns.
IntervalBounds = tuple[str, str]


def bin_start(position: Column, width: Column | int) -> Column:
    """Return the start of the bin of the given ``width`` that contains ``position``."""
    return position - F.pmod(position, width)


@dataclass(frozen=True)
class IntervalBins:
    """Integer bins of ascending ``widths``. A point shares exactly one bin with each interval that contains it."""

    widths: Sequence[int]

    def width_for(self, start: Column, end: Column) -> Column:
        """Return the smallest width that is at least the interval's length, falling back to the largest."""
        candidate_widths = [
            F.when(end - start < width, F.lit(width)) for width in self.widths[:-1]
        ]
        return F.coalesce(*candidate_widths, F.lit(self.widths[-1])).cast(LONG)

    def of_points(self, df: DataFrame, position: Column) -> DataFrame:
        """Explode to one row per width, adding the ``BIN_KEYS`` of the bin that contains ``position``."""
        exploded_df = df.withColumn(
            "bin_width",
            F.explode(F.array(*(F.lit(width).cast(LONG) for width in self.widths))),
        )
        return exploded_df.withColumn(
            "bin_start", bin_start(position, F.col("bin_width"))
        )

    def of_intervals(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Explode each interval to one row per bin it overlaps at its assigned width, adding the ``BIN_KEYS``."""
        width = F.col("bin_width")
        with_width_df = df.filter(start <= end).withColumn(
            "bin_width", self.width_for(start, end)
        )
        bin_starts = F.sequence(bin_start(start, width), bin_start(end, width), width)
        return with_width_df.withColumn("bin_start", F.explode(bin_starts))


_ALL_BINS = IntervalBins([4**power for power in range(31)])


def _place(df: DataFrame, name: str) -> Column:
    data_type = df.schema[name].dataType
    return (
        F.unix_date(name)
        if data_type == DATE
        else F.unix_micros(name) if data_type == TIMESTAMP else F.col(name)
    ).cast(LONG)


def range_join(
    points: DataFrame,
    point_col: str,
    intervals: DataFrame,
    bounds: IntervalBounds,
    keys: Sequence[str] = (),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join each row of ``points`` to every interval that has the same ``keys`` and contains its ``point_col``.

    Both sides are read several times, so checkpoint them if they are expensive to compute.
    """
    position, (start, end) = _place(points, point_col), (
        _place(intervals, name) for name in bounds
    )
    # Points are replicated once per width, so use only the widths that the intervals need.
    required_widths = (
        intervals.filter(start <= end)
        .select(_ALL_BINS.width_for(start, end))
        .distinct()
        .collect()
    )
    bins = IntervalBins(sorted(width for (width,) in required_widths) or [1])
    binned_sides = bins.of_points(points, position), bins.of_intervals(
        intervals, start, end
    )
    # Spark's size estimate ignores the exploded rows, so it would broadcast millions of rows as a small table.
    candidate_pairs = tiled_join(
        *binned_sides, [*keys, *BIN_KEYS], tile_rows, may_broadcast=False
    )
    return candidate_pairs.filter(position.between(start, end)).drop(*BIN_KEYS)


def overlap_join(
    left: DataFrame,
    left_bounds: IntervalBounds,
    right: DataFrame,
    right_bounds: IntervalBounds,
    keys: Sequence[str] = (),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join left and right intervals that have the same ``keys`` and overlap.

    Two intervals overlap if and only if one starts inside the other, so this is a union of two range joins.
    """

    def join_on_start(
        side: DataFrame,
        bounds: IntervalBounds,
        other: DataFrame,
        other_bounds: IntervalBounds,
    ) -> DataFrame:
        return range_join(
            side.filter(F.col(bounds[0]) <= F.col(bounds[1])),
            bounds[0],
            other,
            other_bounds,
            keys,
            tile_rows,
        )

    right_starts_later = join_on_start(right, right_bounds, left, left_bounds).filter(
        F.col(right_bounds[0]) > F.col(left_bounds[0])
    )
    return join_on_start(left, left_bounds, right, right_bounds).unionByName(
        right_starts_later
    )


def find_overlapping_pairs(
    intervals: DataFrame,
    bounds: IntervalBounds,
    keys: Sequence[str],
    identity: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each pair of overlapping intervals with the same ``keys`` and different ``identity`` exactly once.

    The non-key columns of the two rows are returned as structs ``a`` and ``b``, where ``a`` has the smaller identity.
    """
    start_col, end_col = bounds
    payload = F.struct(*intervals.drop(*keys).columns)
    intervals = checkpoint(intervals.filter(F.col(start_col) <= F.col(end_col)))
    start_points = intervals.select(
        *keys, F.col(start_col).alias("later_start"), payload.alias("later")
    )
    ranges = intervals.select(*keys, start_col, end_col, payload.alias("earlier"))
    later, earlier = F.col("later"), F.col("earlier")
    is_ordered = earlier[identity] < later[identity]
    # Intervals with the same start match in both directions, so break the tie by identity.
    is_unique_pair = F.when(
        later[start_col] == earlier[start_col], is_ordered
    ).otherwise(earlier[identity] != later[identity])
    pairs = range_join(
        start_points, "later_start", ranges, bounds, keys, tile_rows
    ).filter(is_unique_pair)
    a = F.when(is_ordered, earlier).otherwise(later)
    b = F.when(is_ordered, later).otherwise(earlier)
    return pairs.select(*keys, a.alias("a"), b.alias("b"))
