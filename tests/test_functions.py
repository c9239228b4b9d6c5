"""Tests for column expressions and date arithmetic, using hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotesieve.functions import addresses, dates, numbers, prices
from quotesieve.schemas import DATE, DOUBLE, INT, PRICE, STRING, record
from quotesieve.session import create_literal_df
from tests.support import day


def evaluate(spark, function, values, data_type=STRING):
    df = create_literal_df(spark, [(value,) for value in values], record(x=data_type))
    return dict(df.select("x", function(F.col("x"))).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            numbers.parse_price,
            {
                " 12.5 ": Decimal("12.5"),
                "0.00005": Decimal("0.0001"),
                "-0.00005": Decimal("-0.0001"),
            }
            | {
                "0" * 50 + "7": 7,
                "1." + "0" * 4 + "4" + "9" * 50: 1,
                "99999999999999.9999": Decimal("99999999999999.9999"),
            }
            | dict.fromkeys(
                [
                    "99999999999999.99995",
                    "9" * 50,
                    "12d",
                    "nan",
                    "1,200",
                    "+1",
                    ".5",
                    "5.",
                    "1\n",
                    "",
                    None,
                ]
            ),
        ),
        (
            numbers.parse_volume,
            {
                "12.0": 12,
                " -3 ": -3,
                "0" * 30 + "1": 1,
                "9223372036854775807": 2**63 - 1,
            }
            | dict.fromkeys(["9223372036854775808", "12.5", "12.", "1e3", "-", None]),
        ),
        (
            numbers.parse_figure,
            {"1,23,456.50": 123456.5, "\xa0 -2\n": -2, "+.5E1": 5, "5.": 5, ", 7": 7}
            | dict.fromkeys(
                [
                    "--",
                    "nan",
                    "inf",
                    "4d",
                    "12%",
                    "(3.10)",
                    "1e999",
                    "1 2",
                    "1_0",
                    "\u0661",
                    ".",
                    "",
                    None,
                ]
            ),
        ),
        (
            lambda _: numbers.clean_code("x"),
            {
                "500325.0": "500325",
                "5.00": "5.00",
                "A5.0": "A5.0",
                ".0": ".0",
                None: None,
            },
        ),
        (
            dates.parse_date_key,
            {"20240229": day("02-29")}
            | dict.fromkeys(
                ["20230229", "2024083", "20240830\n", "00000101", "latest", None]
            ),
        ),
    ],
)
def test_strings_are_parsed_strictly(spark, function, expected):
    assert evaluate(spark, function, expected) == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20))
def test_format_figure_round_trips(spark, values):
    for value, text in evaluate(
        spark, numbers.format_figure, [*values, 1e7, 1.5e-9], DOUBLE
    ).items():
        assert float(text) == value
        assert set(text) <= set("-0123456789.")


def test_growth_from_zero_is_infinite_and_never_nan(spark):
    cases = {
        (6, 3): 2,
        (6, 0): float("inf"),
        (-6, 0): -float("inf"),
        (0, 0): None,
        (None, 0): None,
        (6, None): None,
    }
    df = create_literal_df(spark, cases, record(now=INT, before=INT))
    actual = df.select(
        "*", prices.growth_ratio(F.col("now"), F.col("before"))
    ).collect()
    assert {(current, previous): ratio for current, previous, ratio in actual} == cases


PRICE_STRATEGY = st.none() | st.decimals(
    "-99999999999999.9999", "99999999999999.9999", places=4
)
DATE_STRATEGY = st.sampled_from(
    [date(1901, 1, 1), date(1970, 1, 1), day("08-29"), day("08-30"), date(9999, 12, 31)]
)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), DATE_STRATEGY, PRICE_STRATEGY), min_size=30)
)
def test_last_close_returns_max_close_on_latest_date(spark, quotes):
    df = create_literal_df(spark, quotes, record(key=INT, date=DATE, close=PRICE))
    sorted_quotes = sorted(
        quotes, key=lambda quote: (quote[1], quote[2] is not None, quote[2] or 0)
    )
    assert dict(df.groupBy("key").agg(prices.last_close()).collect()) == {
        key: close for key, _, close in sorted_quotes
    }


def test_period_start():
    assert dates.period_start(day("02-29"), "quarter", back=1) == day("2023-10-01")
    assert dates.period_start(day("09-30"), "quarter") == day("07-01")
    assert dates.period_start(day("08-30"), "month", back=12) == day("2023-08-01")


def test_months_before_handles_leap_day():
    assert dates.months_before(day("02-29"), 24) == day("2022-02-28")
    assert dates.months_before(day("09-13"), 24) == day("2022-09-13")


def test_prefix_search_terms_have_at_least_four_characters(spark):
    companies_df = create_literal_df(
        spark,
        [("I", "ABCDEF"), ("I", "ABCD"), ("I", "ABC")],
        record(isin=STRING, symbol=STRING),
    )
    assert dict(
        companies_df.select("symbol", addresses.prefix_search_terms()).collect()
    ) == {
        "ABCDEF": ["I", "ABCDEF", "ABCDE", "ABCD"],
        "ABCD": ["I", "ABCD"],
        "ABC": ["I"],
    }
