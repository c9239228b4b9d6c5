"""Strict conversions between strings and numbers.

Spark's casts accept ``12d``, ``nan`` and ``Infinity``, so every string is validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotesieve.schemas import PRICE

_DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *(-?[0-9]+)(\.0+)? *\z"
_WHITESPACE_PATTERN = r"[\s\p{Z}\x85]*+"
_SCRAPED_NUMBER_PATTERN = rf"\A{_WHITESPACE_PATTERN}([+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?){_WHITESPACE_PATTERN}\z"
# Enough optional decimal places for the smallest double, so that no precision is lost.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def parse_price(text: Column) -> Column:
    """Parse a day-file price to four decimal places, rounding half away from zero; null if malformed or too large."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(PRICE))


def parse_volume(text: Column) -> Column:
    """Parse a day-file share count; null if malformed, fractional or too large. ``12.0`` is accepted as an integer."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def parse_figure(text: Column) -> Column:
    """Parse a number scraped from a web page, such as ``1,23,456.50``; null if malformed or not finite."""
    number = F.regexp_extract(
        F.replace(text, F.lit(",")), _SCRAPED_NUMBER_PATTERN, 1
    ).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def format_figure(number: Column) -> Column:
    """Format a double as a plain decimal string, without exponent or separators, that round-trips exactly."""
    return F.call_function("format_number", number, F.lit(_FULL_PRECISION_FORMAT))


def clean_code(column: str) -> Column:
    """Strip the trailing ``.0`` that numeric codes in the named column get when a tool saves them as floats."""
    saved_as_float = rf"endswith({column}, '.0') AND {column} RLIKE r'\A[0-9]+\.0\z'"
    return F.expr(f"if({saved_as_float}, substring_index({column}, '.', 1), {column})")
