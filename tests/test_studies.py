"""Test the turnover cube, alert reconciliation and backtest against results computed by hand or in plain Python."""

from collections import defaultdict
from itertools import product

import pytest

from quotesieve.markets import PLACEHOLDER_ISIN
from quotesieve.operators.backtest import backtest
from quotesieve.operators.history import PriceHistory
from quotesieve.operators.reconciliation import diff_labels, reconcile_alerts
from quotesieve.operators.screens import NEW_HIGH
from quotesieve.operators.turnover import build_turnover_cube
from quotesieve.queries import watchlists
from quotesieve.sources.tables import Tables
from tests import brute_force
from tests.odd_tables import DATES
from tests.support import (
    alert,
    assert_same_rows,
    day,
    make_df,
    quote,
    rows,
    find_shuffles_with_column,
)


def company(name, isin, *sectors):
    return {
        "name": name,
        "isin": isin,
        "attrs": [{"label": "sector", "value": sector} for sector in sectors],
    }


COMPANIES = [
    company("A", "ZZ1", "Old"),
    company("B", "ZZ1", "First", "Steel"),
    company("C", "ZZ2", "Paper"),
]
COMPANIES += [
    company("D", "ZZ2"),
    company("E", PLACEHOLDER_ISIN, "Funds"),
    company("F", None, "Nothing"),
]
QUOTES = [
    quote(trade_date, close, 10, isin=isin, exchange=exchange)
    for trade_date, close, isin, exchange in product(
        ["07-31", "08-01", "08-02"],
        [2, None],
        ["ZZ1", "ZZ2", PLACEHOLDER_ISIN, None],
        ["NSE", "BSE"],
    )
][3:]


def test_cube_computes_all_subtotals_with_null_for_unknown_sector(spark):
    groups = defaultdict(list)
    for row, grouping_flags in product(QUOTES, product([False, True], repeat=3)):
        values = (
            row["exchange"],
            "Steel" if row["isin"] == "ZZ1" else None,
            row["date"].replace(day=1),
        )
        groups[
            *(
                None if flag else value
                for flag, value in zip(grouping_flags, values, strict=True)
            ),
            *grouping_flags,
        ].append(row)
    expected = {
        key: (
            len(group),
            len({q["isin"] for q in group} - {None}),
            10 * len(group),
            sum(10 * (q["close"] or 0) for q in group),
        )
        for key, group in groups.items()
    }
    actual = build_turnover_cube(
        make_df(spark, "stored_quotes", QUOTES),
        make_df(spark, "company_directory", COMPANIES),
    ).collect()
    assert (
        len(actual) == len(expected)
        and {row[:6]: row[6:] for row in actual} == expected
    )


def test_grouping_sets_match_corresponding_cube_rows(spark):
    inputs = make_df(spark, "stored_quotes", QUOTES), make_df(
        spark, "company_directory", COMPANIES
    )
    expected = (
        build_turnover_cube(*inputs)
        .filter("all_periods AND (all_exchanges OR all_sectors)")
        .drop("period", "all_periods")
    )
    assert_same_rows(
        build_turnover_cube(*inputs, [["sector"], ["exchange"], [], ["sector"]]),
        expected,
    )
    with pytest.raises(ValueError, match="unknown dimensions"):
        build_turnover_cube(*inputs, [["country"]])


def test_cube_scans_quotes_once(spark, odd_dir, capsys):
    build_turnover_cube(
        Tables(spark, odd_dir)["stored_quotes"],
        make_df(spark, "company_directory", COMPANIES),
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == plan.count("Expand") == 1
        and "HashAggregate" in plan.split("Expand")[1]
    )


def test_reconciliation_counts_duplicates_and_matches_null_keys(spark):
    cases = {
        "SAME": (["a, b"], ["b, a"]),
        None: (["a, , a", None], ["a, c"]),
        "TWICE": (["a", ""], ["a"]),
        "GONE": ([None], []),
        "NEW": ([], ["\U0001f600, ￮,  a,b"]),
    }
    saved, replayed = (
        [
            alert("08-01", labels, symbol=symbol)
            for symbol, sides in cases.items()
            for labels in sides[n]
        ]
        for n in (0, 1)
    )
    alert_dfs = [
        make_df(spark, "alert_history", alerts) for alerts in (saved, replayed)
    ]
    actual = rows(reconcile_alerts(*alert_dfs))
    assert {row["symbol"]: tuple(row.values())[4:] for row in actual} == {
        "SAME": ("same", 1, 1, ["a", "b"], [], []),
        None: ("differs", 2, 1, ["a"], ["a"], ["c"]),
        "TWICE": ("differs", 2, 1, ["a"], [], []),
        "GONE": ("saved_only", 1, 0, [], [], []),
        "NEW": ("replayed_only", 0, 1, [], [], [" a,b", "￮", "\U0001f600"]),
    }
    assert_same_rows(diff_labels(*alert_dfs), brute_force.label_changes(actual))


def test_reconciliation_is_empty_after_last_quote_and_rejects_reversed_range(
    spark, odd_dir
):
    assert watchlists.reconcile_alerts(
        spark, odd_dir, day("10-01"), day("10-05")
    ).isEmpty()
    with pytest.raises(ValueError, match="after its end"):
        watchlists.reconcile_alerts(spark, odd_dir, day("08-02"), day("08-01"))


def test_backtest_holds_position_for_holding_period_from_day_after_signal(spark):
    closes = {"08-01": 16, "08-02": 32, "08-03": 0, "08-04": 8, "08-05": 4}
    quotes_df = make_df(
        spark,
        "stored_quotes",
        [quote(trade_date, close) for trade_date, close in closes.items()],
    )
    actual = (
        backtest(quotes_df, [*map(day, closes)], [NEW_HIGH], holding_days=2)
        .orderBy("portfolio", "date")
        .collect()
    )
    common_rows = [(0, 1, 1, 1), (1, 2, 2, 1), (0, 1, 2, 1), (1, 0.25, 0.5, 0.25)]
    assert [row[2:] for row in actual] == [
        *common_rows,
        (1, 0.5, 0.25, 0.125),
        *common_rows,
        (0, 1, 0.5, 0.25),
    ]


def test_backtest_has_no_lookahead_bias(spark, odd_dir):
    quotes_df = PriceHistory(Tables(spark, odd_dir)["stored_quotes"]).listed()
    cutoff_filter = f"date <= '{DATES[22]}'"
    assert_same_rows(
        backtest(quotes_df.filter(cutoff_filter), DATES[:23]),
        backtest(quotes_df, DATES).filter(cutoff_filter),
    )


def test_backtest_shuffles_prices_once(spark):
    quotes_df = make_df(
        spark,
        "stored_quotes",
        [quote("08-01", 10), quote("08-02", 12), quote("08-02", 15)],
    )
    result_df = backtest(quotes_df, [day("08-01"), day("08-02")], screens=())
    assert len(find_shuffles_with_column(result_df, "symbol")) == 1
    assert sorted(row["wealth"] for row in rows(result_df)) == [1, 1.5]
