"""Helpers for boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL OR; return false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, which makes it safe to negate."""
    return condition.eqNullSafe(True)
