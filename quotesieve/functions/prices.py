"""Column expressions and aggregates over quote rows."""

from decimal import Decimal

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from quotesieve.schemas import MONEY, PRICE

# Both are outside the range of a price, whose absolute value is less than 10**14.
_DAY_MULTIPLIER = Decimal(10**15)
_NULL_CLOSE_SENTINEL = Decimal(-4 * 10**14)


def listing_window(*extra_keys: Column | str) -> WindowSpec:
    """Return a window partitioned by listing. Symbol comes first because Spark sorts fastest on a selective first key."""
    return Window.partitionBy("symbol", "isin", "exchange", *extra_keys)


def traded_value() -> Column:
    """Compute close times volume as an exact decimal; null if either is null."""
    return (F.col("close") * F.col("volume")).cast(MONEY)


def total(amount: Column | str) -> Column:
    """Aggregate: sum the non-null values, returning 0 rather than null if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def last_close() -> Column:
    """Aggregate: return the maximum close on the group's latest date, or null if that date has none.

    Equivalent to ``max(struct(date, close)).close``, but a struct in the aggregation buffer forces a sort-based
    aggregate. Packing date and close into one decimal lets Spark use a hash aggregate instead.
    """

    def encode_date(day: Column) -> Column:
        return F.unix_date(day) * F.lit(_DAY_MULTIPLIER)

    max_packed = F.max(
        encode_date(F.col("date")) + F.coalesce("close", F.lit(_NULL_CLOSE_SENTINEL))
    )
    return (max_packed - encode_date(F.max("date"))).try_cast(PRICE)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null if the divisor is zero."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def growth_ratio(current: Column, previous: Column) -> Column:
    """Compute ``current / previous``. Growth from zero is signed infinity, and 0 / 0 is null rather than NaN."""
    is_from_zero = (previous == 0) & (current != 0)
    return F.when(is_from_zero, F.signum(current) * float("inf")).otherwise(
        safe_divide(current, previous)
    )
