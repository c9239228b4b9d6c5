"""Tests for the screens and watchlist rules, using hand-computed cases."""

import random
from dataclasses import replace

import pytest

from quotesieve.functions.dates import calendar_days
from quotesieve.operators.highs import rolling_highs
from quotesieve.operators.history import PriceHistory
from quotesieve.operators.hits import unpivot_hits, screen_day, screen_days
from quotesieve.operators.periods import ROWS_PER_TASK_KEY
from quotesieve.operators.replay import replay
from quotesieve.operators.screens import (
    ALL_SCREENS,
    QUARTERLY_SURGE,
    THRICE_IN_12_MONTHS,
    TWICE_IN_6_MONTHS,
)
from quotesieve.operators.watchlist import (
    BY_LISTING_RULES,
    DAILY_RULES,
    EVERY_SCREEN_RULES,
    WatchlistRules,
    build_watchlist,
)
from quotesieve.plans.screening import replay_watchlists, run_watchlist
from quotesieve.session import checkpoint
from quotesieve.sources.alert_history import AlertHistory
from quotesieve.sources.tables import Tables
from tests.support import (
    alert,
    assert_same_rows,
    collect_values,
    day,
    make_df,
    quote,
    rows,
    session_setting,
    find_shuffles_with_column,
)

TODAY = day("08-30")
QUARTERLY, THRICE, TWICE = (
    screen.label for screen in (QUARTERLY_SURGE, THRICE_IN_12_MONTHS, TWICE_IN_6_MONTHS)
)
YEAR_OF_QUOTES = [
    ("2023-08-16", 10, 100_000),
    ("2023-11-15", 10, 210_000),
    ("02-15", 10, 430_000),
    ("08-30", 10, 870_000),
]
# Each case defines one listing: the screen name, whether a hit is expected, and its (date, close, volume) quotes.
CASES = {
    "no trade on the day": (
        "monthly_surge",
        True,
        [("07-15", 10, 100_000), ("08-20", 11, 300_000)],
    ),
    "ratio exactly 3": (
        "monthly_surge",
        False,
        [("07-15", 10, 100_000), ("08-20", 12, 250_000)],
    ),
    "value exactly at the floor": (
        "monthly_surge",
        False,
        [("07-15", 10, 10_000), ("08-20", 20, 100_000)],
    ),
    "flat close": (
        "monthly_surge",
        False,
        [("07-15", 10, 100_000), ("08-20", 10, 400_000)],
    ),
    "growth from zero": (
        "monthly_surge",
        True,
        [("07-15", 10, 0), ("08-20", 11, 300_000)],
    ),
    "a month between": (
        "monthly_surge",
        False,
        [("06-14", 10, 100_000), ("08-20", 11, 300_000)],
    ),
    "last close unknown": (
        "monthly_surge",
        False,
        [("07-15", 10, 1), ("08-20", 11, 300_000), ("08-21", None, 1)],
    ),
    "surge still to come": (
        "monthly_surge",
        False,
        [("07-15", 10, 1), ("08-20", 11, 1), ("08-31", 11, 300_000)],
    ),
    "surge undone later": (
        "monthly_surge",
        True,
        [("07-15", 10, 1), ("08-20", 11, 10**6), ("08-31", 11, -(10**6))],
    ),
    "summed by day": (
        "quarterly_surge",
        True,
        [("05-15", 10, 300_000), ("07-15", 20, 200_000), ("08-20", 11, 200_000)],
    ),
    "last close": (
        "quarterly_surge",
        False,
        [("05-15", 10, 300_000), ("07-15", 20, 200_000), ("08-20", 9, 300_000)],
    ),
    "gaps, falling": (
        "twice_in_6_months",
        True,
        [("02-15", 10, 100_000), ("05-15", 9, 300_000), ("08-30", 8, 700_000)],
    ),
    "a day early": (
        "twice_in_6_months",
        False,
        [("02-15", 10, 100_000), ("05-15", 9, 300_000), ("08-29", 8, 700_000)],
    ),
    "base too old": (
        "twice_in_6_months",
        False,
        [("01-31", 10, 100_000), ("05-15", 9, 300_000), ("08-30", 8, 700_000)],
    ),
    "window starts on the 1st": ("thrice_in_12_months", True, YEAR_OF_QUOTES),
    "shorter window": ("twice_in_6_months", False, YEAR_OF_QUOTES),
    "high just expired": (
        "new_high",
        True,
        [("2023-08-31", 100, 1), ("2023-09-01", 50, 1), ("08-30", 50, 1)],
    ),
    "high just inside": ("new_high", False, [("2023-09-01", 51, 1), ("08-30", 50, 1)]),
    "first day of trading": ("new_high", True, [("08-30", 1, 1)]),
}


@pytest.fixture(scope="module", params=["one day", "many days"])
def hits(spark, request):
    quotes_df = make_df(
        spark,
        "stored_quotes",
        [quote(*row, symbol=case) for case in CASES for row in CASES[case][2]],
    )
    if request.param == "one day":
        flags_df = screen_day(quotes_df, TODAY, ALL_SCREENS)
    else:
        flags_df = screen_days(
            quotes_df, calendar_days(day("01-01"), day("12-31")), ALL_SCREENS
        )
    return collect_values(
        unpivot_hits(flags_df, ALL_SCREENS), "run_date", "symbol", "screen"
    )


@pytest.mark.parametrize("case", CASES)
def test_screen(hits, case):
    screen, expected, _ = CASES[case]
    assert ((TODAY, case, screen) in hits) == expected


@pytest.mark.parametrize("weeks", [1, 5, 52])
def test_rolling_highs_match_brute_force(spark, weeks):
    rng = random.Random(weeks)
    dates = calendar_days(day("2023-01-01"), TODAY)
    series = {
        "falling": {date: 1000 - n for n, date in enumerate(dates)},
        "ragged": {date: rng.randrange(200) for date in rng.sample(dates, 400)},
    }
    expected = [
        (
            symbol,
            as_of,
            *max(
                (high, date)
                for date, high in highs.items()
                if 0 <= (as_of - date).days <= 7 * weeks
            ),
        )
        for symbol, highs in series.items()
        for as_of in highs
    ]
    quotes = [
        quote(date, high, symbol=symbol)
        for symbol, highs in series.items()
        for date, high in highs.items()
    ]
    actual_df = rolling_highs(make_df(spark, "stored_quotes", quotes), weeks)
    assert sorted(
        collect_values(actual_df, "symbol", "date", "high_max", "high_date")
    ) == sorted(expected)


def quarterly_rising_quotes(**listing):
    return [quote("05-15", 10, 1, **listing), quote("07-01", 20, 1_000_000, **listing)]


def steadily_rising_quotes(**listing):
    dates = ["04-15", "05-15", "06-14", "07-15", "08-30"]
    return [
        quote(date, 10 + n, 1_000_000 * 3**n, **listing) for n, date in enumerate(dates)
    ]


def watchlist(spark, quotes, history=(), rules=DAILY_RULES):
    watchlist_df = build_watchlist(
        make_df(spark, "stored_quotes", quotes),
        TODAY,
        make_df(spark, "alert_history", history),
        rules,
    )
    return collect_values(watchlist_df, "exchange", "symbol", "filter")


def test_prior_alerts_suppress_each_screen_for_its_own_period(spark):
    rules = WatchlistRules(
        screens=(QUARTERLY_SURGE, THRICE_IN_12_MONTHS, TWICE_IN_6_MONTHS),
        one_per_isin=False,
    )
    history = [
        alert("07-31", f"{QUARTERLY}, {TWICE}", symbol="JULY"),
        alert("06-28", QUARTERLY, symbol="JUNE"),
        alert("08-30", QUARTERLY, symbol="RERUN"),
        alert("08-20", THRICE, symbol="THRICE"),
        alert("08-20", f"{TWICE} (checked)", symbol="TWICE"),
    ]
    quotes = [
        row
        for prior_alert in history
        for row in steadily_rising_quotes(symbol=prior_alert["symbol"])
    ]
    assert watchlist(spark, quotes, history, rules) == [
        ("NSE", "JULY", f"{THRICE}, {TWICE}"),
        ("NSE", "JUNE", f"{QUARTERLY}, {THRICE}, {TWICE}"),
        ("NSE", "RERUN", f"{QUARTERLY}, {THRICE}, {TWICE}"),
        ("NSE", "THRICE", f"{QUARTERLY}, {TWICE}"),
        ("NSE", "TWICE", QUARTERLY),
    ]


def test_preferred_listing_keeps_only_its_own_labels(spark):
    quotes = quarterly_rising_quotes() + steadily_rising_quotes(exchange="BSE")
    assert watchlist(spark, quotes) == [("NSE", "ALPHA", QUARTERLY)]
    bse_first_rules = replace(DAILY_RULES, preferred_exchanges=("BSE", "NSE"))
    assert watchlist(spark, quotes, rules=bse_first_rules) == [
        ("BSE", "ALPHA", f"{QUARTERLY}, {TWICE}")
    ]


def test_excluded_symbol_removes_its_security_from_watchlist(spark):
    quotes = [
        row
        for name in ("GOLDETF", "ADANIX", "ETFCO", "XRELIANCE")
        for row in quarterly_rising_quotes(symbol=name, isin=name)
    ]
    quotes += quarterly_rising_quotes(symbol="GOLD", isin="GOLDETF", exchange="BSE")
    assert [symbol for _, symbol, _ in watchlist(spark, quotes)] == [
        "ETFCO",
        "XRELIANCE",
    ]


def test_invalid_rules_raise():
    with pytest.raises(ValueError, match="at least one screen"):
        WatchlistRules(screens=())
    with pytest.raises(ValueError, match="unit must be"):
        replace(QUARTERLY_SURGE, unit="week")


def run_replay(spark, quotes, start_date, end_date):
    quotes_df = make_df(spark, "stored_quotes", quotes)
    history_df = make_df(spark, "alert_history", [])
    return rows(
        replay(
            quotes_df, calendar_days(day(start_date), day(end_date)), history_df
        ).orderBy("run_date")
    )


def test_dual_listing_is_reported_for_nse_then_bse(spark):
    alerts = run_replay(
        spark,
        quarterly_rising_quotes() + quarterly_rising_quotes(exchange="BSE"),
        "08-27",
        "08-29",
    )
    assert [(row["date_str"], row["exchange"]) for row in alerts] == [
        ("20240827", "NSE"),
        ("20240828", "BSE"),
    ]


def test_isin_with_more_listings_than_days_reports_one_new_listing_per_day(spark):
    symbols = [f"S{n:03d}" for n in range(150)]
    alerts = run_replay(
        spark,
        [row for symbol in symbols for row in quarterly_rising_quotes(symbol=symbol)],
        "07-01",
        "10-05",
    )
    assert [row["symbol"] for row in alerts] == symbols[::-1][:92]


@pytest.mark.parametrize(
    "rules", [EVERY_SCREEN_RULES, BY_LISTING_RULES], ids=["every_screen", "by_listing"]
)
def test_replay_matches_sequential_daily_runs(spark, odd_dir, rules):
    quotes_df = checkpoint(
        PriceHistory(Tables(spark, odd_dir)["stored_quotes"]).listed()
    )
    run_dates = [day(text) for text in ("07-31", "08-01", "08-25", "08-29", "08-30")]
    expected_alerts = []
    for run_date in run_dates:
        watchlist_df = build_watchlist(
            quotes_df, run_date, make_df(spark, "alert_history", expected_alerts), rules
        )
        expected_alerts += [row | {"run_date": run_date} for row in rows(watchlist_df)]
    assert_same_rows(
        replay(quotes_df, run_dates, make_df(spark, "alert_history", []), rules),
        expected_alerts,
    )


def test_incremental_replay_matches_full_replay_and_clears_stale_days(
    spark, odd_dir, tmp_path
):
    quotes_df = Tables(spark, odd_dir)["stored_quotes"]
    full_history, incremental_history = (
        AlertHistory(spark, tmp_path / name) for name in ("whole", "pieces")
    )
    incremental_history.save(
        make_df(spark, "alert_history", [alert("08-25", QUARTERLY, symbol="STALE")])
    )
    replay_watchlists(quotes_df, day("08-20"), TODAY, full_history)
    replay_watchlists(quotes_df, day("08-20"), day("08-27"), incremental_history)
    replay_watchlists(quotes_df, day("08-28"), TODAY, incremental_history)
    assert_same_rows(incremental_history.read(), full_history.read())


def test_rerun_overwrites_its_day_even_with_empty_result(spark, tmp_path):
    alerts = AlertHistory(spark, tmp_path / "alerts")
    for _ in range(2):
        assert (
            run_watchlist(
                make_df(spark, "stored_quotes", steadily_rising_quotes()),
                day("09-13"),
                alerts,
            )
            == TODAY
        )
        assert collect_values(alerts.read(), "symbol", "date_str") == [
            ("ALPHA", "20240830")
        ]
    run_watchlist(make_df(spark, "stored_quotes", [quote("08-30")]), TODAY, alerts)
    assert alerts.read().isEmpty()


def test_screen_days_uses_one_shuffle_with_partitions_scaled_to_input(spark):
    dates = calendar_days(day("08-01"), day("08-30"))
    n_listings = spark.sparkContext.defaultParallelism + 3
    quotes_df = make_df(
        spark,
        "stored_quotes",
        [quote(date, symbol=f"S{n}") for date in dates for n in range(n_listings)],
    )
    with session_setting(spark, ROWS_PER_TASK_KEY, str(len(dates))):
        flags_df = screen_days(quotes_df, dates, ALL_SCREENS)
    (shuffle,) = find_shuffles_with_column(flags_df, "high")
    assert f", {n_listings}), REPARTITION_BY_NUM" in shuffle.splitlines()[0]
    assert not find_shuffles_with_column(flags_df, "run_date")
    assert flags_df.filter("new_high").count() == n_listings * len(dates)


def test_date_range_starting_mid_month_matches_single_day_hits(spark):
    rng = random.Random(0)
    dates = calendar_days(day("2023-06-01"), day("09-10"))
    closes = [None, 0, 5, 10, 20, 40]
    volumes = [None, -200_000, 1, 1000, 100_000, 900_000]
    quotes = [
        quote(date, rng.choice(closes), rng.choice(volumes), symbol=f"S{n}")
        for n in range(150)
        for date in rng.choices(dates, k=rng.choice([8, 30, 90]))
    ]
    quotes, run_dates = make_df(spark, "stored_quotes", quotes), [
        day("07-17"),
        day("08-01"),
        day("09-05"),
    ]
    expected = [
        hit
        for run_date in run_dates
        for hit in rows(screen_day(quotes, run_date, ALL_SCREENS))
    ]
    assert all(any(hit[screen.name] for hit in expected) for screen in ALL_SCREENS)
    assert_same_rows(screen_days(quotes, run_dates, ALL_SCREENS), expected)
