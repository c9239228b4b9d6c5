"""Test queries on small inputs against hand-computed results, covering ties, nulls and boundary values.

All companies, URLs and pages in this module are fictional.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal
from math import inf

import pytest

from quotesieve.markets import INDEX_URL, PLACEHOLDER_ISIN
from quotesieve.queries.catalog import discover_queries
from quotesieve.sources.tables import TABLE_SCHEMAS
from tests.odd_tables import SELECTORS
from tests.support import alert, assert_same_rows, day, quote, rows, write_tables

MONTHLY = "300% value over prior month"
QUARTERLY = "200% value over prior quarter"
HIGH = "52 week high"
THRICE = "200% thrice in 12 months"
TWICE = "200% twice in 6 months"
ALPHA = ("NSE", "ALPHA", "ZZ1")
EXAMPLES = {}


def example(function):
    """Register a function, named after its query, that returns input tables and the expected rows."""
    EXAMPLES[function.__name__] = function
    return function


def company_url(name):
    return f"{INDEX_URL}company/{name}"


def pages(**html_by_name):
    return [
        {"url": company_url(name), "html": html} for name, html in html_by_name.items()
    ]


def companies(*pairs):
    return [{"isin": isin, "symbol": symbol} for isin, symbol in pairs]


def search_results(term, *ranked_urls):
    return [{"term": term, "rank": rank, "url": url} for rank, url in ranked_urls]


def site_search_term(keywords):
    return f"{keywords} site:{INDEX_URL}"


def legacy_bse_quote(trade_date, scrip_code, *quote_args):
    return quote(
        trade_date,
        *quote_args,
        exchange="BSE",
        symbol="OLD NAME ",
        isin=scrip_code,
        alt_id=None,
    )


def current_bse_quote(trade_date, scrip_code, symbol, isin, *quote_args):
    return quote(
        trade_date,
        *quote_args,
        exchange="BSE",
        symbol=symbol,
        isin=isin,
        alt_id=scrip_code,
    )


def raw_quote_line(file_name, symbol="ALPHA", close="10", src="NSE"):
    prices = dict.fromkeys(("opnpric", "hghpric", "lwpric", "clspric"), close)
    identifiers = {
        "file_name": file_name,
        "src": src,
        "tckrsymb": symbol,
        "isin": "ZZ1",
        "fininstrmid": "1",
        "sctysrs": "EQ",
    }
    return identifiers | prices | {"ttltradgvol": "100"}


@example
def resolve_company_urls():
    entries = [
        ("a", "ZZ1", "other"),
        ("b", "ZZ1", "one"),
        ("c", "ZZ2", "other"),
        ("d", "ZZ5", "failed"),
    ]
    tables = {
        "saved_watchlist": companies(
            *zip("ZZ1 ZZ1 ZZ2 ZZ3 ZZ4 ZZ5".split(), "ONE ONE TWO TRI FOUR FIVE".split())
        )
        + companies(("ZZ1", None)),
        "company_directory": [
            {"name": name, "isin": isin, "url": company_url(page)}
            for name, isin, page in entries
        ],
        "search_results": search_results(
            site_search_term('"ZZ2" TWO'), (1, company_url("two"))
        )
        + search_results(
            site_search_term('"ZZ3" TRI'),
            (1, f"{INDEX_URL}T"),
            (2, None),
            (5, company_url("two")),
            (5, company_url("tri")),
        )
        + search_results(site_search_term('"ZZ4" FOUR'), (6, company_url("one"))),
        "site_pages": pages(
            one="cap oNe", two="cap TWO", tri="cap zz3", other="CAP TWO", failed=None
        ),
    }
    return tables, [
        ("ZZ1", "ONE", company_url("one"), "directory", True),
        ("ZZ2", "TWO", company_url("other"), "directory", False),
        ("ZZ3", "TRI", company_url("tri"), "search", True),
        ("ZZ4", "FOUR", None, "none", False),
        ("ZZ5", "FIVE", company_url("failed"), "directory", False),
    ]


@example
def resolve_by_prefix():
    tables = {
        "saved_watchlist": companies(
            ("ZZ1", "ALPHAS"), ("ZZ2", "ALP"), ("ZZ3", "ALPH")
        ),
        "search_results": search_results("ZZ1", (1, company_url("plain")), (1, None))
        + search_results("ALPHA", (2, company_url("a")))
        + search_results("ALPH", (1, company_url("b")), (1, company_url("a")))
        + search_results("ALP", (1, company_url("a")))
        + search_results("ZZ3", (1, company_url("b"))),
        "site_pages": pages(a="cap", b="cap", plain="no marker"),
    }
    return tables, [
        ("ZZ1", "ALPHAS", 4, "ALPH", company_url("a")),
        ("ZZ2", "ALP", None, None, None),
        ("ZZ3", "ALPH", 1, "ZZ3", company_url("b")),
    ]


@example
def resolve_by_mode():
    tables = {
        "saved_watchlist": companies(("ZZ1", "ONE"), ("ZZ2", "TWO")),
        "search_results": search_results(
            site_search_term('"ONE" "ZZ1"'),
            (1, company_url("a")),
            (2, company_url("b")),
        )
        + search_results(
            site_search_term('ONE "ZZ1"'),
            (1, company_url("a")),
            (1, company_url("c")),
            (1, company_url("b")),
        )
        + search_results(site_search_term("ONE ZZ1"), (1, company_url("b")))
        + search_results(site_search_term("TWO ZZ2"), (1, company_url("missing"))),
        "site_pages": pages(a="cap of a stranger", b="cap zz1", c="cap one"),
    }
    return tables, [
        ("ZZ1", "ONE", "isin", company_url("b")),
        ("ZZ2", "TWO", None, None),
    ]


@example
def explain_watchlist():
    def make_surge_quotes(exchange, symbol, isin, volume=1_000_000):
        listing_key = {"exchange": exchange, "symbol": symbol, "isin": isin}
        return [
            quote("05-15", 10, 1, **listing_key),
            quote("08-30", 20, volume, **listing_key),
        ]

    listings = [
        ALPHA,
        ("BSE", "ALPHA", "ZZ1"),
        ("NSE", "GOLDETF", "ZZ2"),
        ("BSE", "GOLD", "ZZ2"),
    ]
    tables = {
        # The last listing's traded value equals the minimum threshold, which must be strictly exceeded.
        "stored_quotes": [
            row for listing in listings for row in make_surge_quotes(*listing)
        ]
        + make_surge_quotes("NSE", "LOW", "ZZ3", 300_000),
        "alert_history": [
            alert(run_date, QUARTERLY) for run_date in ("07-01", "07-09", "08-30")
        ]
        + [alert("06-28", QUARTERLY, exchange="BSE")],
    }
    outcomes = [
        ("already_reported", day("07-09")),
        ("reported", None),
        ("symbol_excluded", None),
    ]
    outcomes.append(("other_listing_preferred", None))
    return tables, [
        (*listing, "quarterly_surge", *outcome)
        for listing, outcome in zip(listings, outcomes, strict=True)
    ]


@example
def repeat_alert_audit():
    history = [
        ("06-28", QUARTERLY),
        ("07-01", f"{QUARTERLY}, {MONTHLY}, {HIGH}"),
        ("07-02", f"{HIGH}, {THRICE}"),
    ]
    history += [
        ("07-03", TWICE),
        ("08-01", f"{MONTHLY}, {QUARTERLY}, {TWICE}"),
        ("08-02", f"{THRICE}, {QUARTERLY}"),
    ]
    history += [("08-02", THRICE), ("08-05", QUARTERLY.upper()), ("08-06", None)]
    return {
        "alert_history": [alert(*row) for row in history]
        + [alert("08-07", QUARTERLY, isin=None)]
    }, [
        (*ALPHA, day("08-01"), QUARTERLY, day("07-01")),
        (*ALPHA, day("08-02"), QUARTERLY, day("08-01")),
        (*ALPHA, day("08-02"), THRICE, day("08-01")),
    ]


@example
def prior_alerts():
    history = [
        ("06-30", HIGH),
        ("07-01", HIGH),
        ("07-01", f"{HIGH}, {TWICE}"),
        ("08-29", f"{HIGH} (checked)"),
    ]
    history += [("08-30", TWICE), ("08-01", TWICE.upper()), ("08-01", None)]
    return {
        "alert_history": [alert(*row) for row in history]
        + [alert("08-01", HIGH, symbol=None)]
    }, [
        (*ALPHA, HIGH, day("07-01"), day("08-29"), 2, True),
        (*ALPHA, TWICE, day("07-01"), day("07-01"), 1, False),
    ]


@example
def audit_preference():
    listings = [
        ("ZZ1", "BSE", "A"),
        ("ZZ1", "NSE", "A"),
        ("ZZ1", "BSE", "B"),
        ("ZZ1", None, None),
        ("ZZ2", "NSE", "C"),
    ]
    listings += [("ZZ3", None, None), (None, "NSE", "D")] * 2
    watchlist = [
        {"isin": isin, "exchange": exchange, "symbol": symbol}
        for isin, exchange, symbol in listings
    ]
    return {"saved_watchlist": watchlist}, [
        ("ZZ1", 4, ["BSE", "NSE"], 2, "NSE"),
        ("ZZ3", 2, [], 0, None),
    ]


@example
def reconcile_value():
    input_rows = [
        ("2023-08-01", 5, 0),
        ("01-02", 10, 1000),
        ("03-28", 1, 100),
        ("03-28", 2, 100),
        ("03-27", 9, None),
    ]
    input_rows += [("04-01", 103, 50), ("04-02", None, 7), ("09-02", 1, 1)]
    return {"stored_quotes": [quote(*row) for row in input_rows]}, [
        (*ALPHA, day("2023-07-01"), 0, 0, 5, 0, None, None, "0"),
        (*ALPHA, day("01-01"), 10_300, 1200, 2, 2400, inf, inf, "1,200"),
        (*ALPHA, day("04-01"), 5150, 57, None, None, 0.5, None, "57"),
    ]


@example
def reload_differences():
    stored_quotes = [
        quote("08-30", symbol=symbol)
        for symbol in ("SAME", "TWICE", "TWICE", "PRICE", None)
    ]
    raw_quotes = [
        raw_quote_line("20240830.csv", *row)
        for row in [("SAME",), ("TWICE",), ("PRICE", "11"), ("NEW", "-")]
    ]
    tables = {
        "stored_quotes": [*stored_quotes, quote("08-29")],
        "raw_quotes": [*raw_quotes, raw_quote_line("20240902.csv")],
    }
    return tables, [
        ("NSE", day("08-30"), "TWICE", "ZZ1", "changed", 2, 1, -1000),
        ("NSE", day("08-30"), "PRICE", "ZZ1", "changed", 1, 1, 100),
        ("NSE", day("08-30"), "NEW", "ZZ1", "added", 0, 1, 0),
        ("NSE", day("08-30"), None, "ZZ1", "removed", 1, 0, -1000),
    ]


@example
def merge_quote_layouts():
    legacy_row = {"exchange": "NSE", "symbol": "OLD", "isin": "ZZ1", "series": "EQ"}
    tables = {
        "stored_quotes": [quote("08-28")] * 2,
        "raw_quotes": [
            raw_quote_line("20240828.csv", "LOSES"),
            raw_quote_line("20240828.csv", "B", src="BSE"),
            raw_quote_line("20240829.csv", "N"),
        ],
        "legacy_quotes": [
            legacy_row | {"file_name": f"202408{n}.csv"} for n in (29, 31)
        ]
        + [legacy_row | {"file_name": "20240830.csv", "series": "BE"}],
    }
    return tables, [
        *[("ALPHA", "ZZ1", "1", "NSE", day("08-28"), 10, 10, 10, 10, 100, "stored")]
        * 2,
        ("B", "ZZ1", "1", "BSE", day("08-28"), 10, 10, 10, 10, 100, "new"),
        ("N", "ZZ1", "1", "NSE", day("08-29"), 10, 10, 10, 10, 100, "new"),
        (
            "OLD",
            "ZZ1",
            None,
            "NSE",
            day("08-31"),
            None,
            None,
            None,
            None,
            None,
            "legacy",
        ),
    ]


@example
def normalize_legacy_quotes():
    base_row = {
        "file_name": "20230125.csv",
        "symbol": "A",
        "series": "Q",
        "isin": "ZZ1",
        "tottrdqty": "5.0",
    }
    base_row |= {
        "sc_name": "A LTD ",
        "sc_code": "7.0",
        "sc_type": "Q",
        "no_of_shrs": "1,200",
    }
    base_row |= {"open": " 1.5 ", "high": "nan", "low": "-", "close": "2"}
    overrides = [{"exchange": exchange} for exchange in ("NSE", "BSE", "nse")] + [
        {"exchange": "BSE", "sc_type": "q"}
    ]
    overrides.append({"exchange": "NSE", "file_name": "20230230.csv"})
    prices = (Decimal("1.5"), None, None, 2)
    trade_date = day("2023-01-25")
    return {"legacy_quotes": [base_row | override for override in overrides]}, [
        ("NSE", trade_date, "A", "ZZ1", "Q", *prices, 5),
        ("BSE", trade_date, "A LTD ", "7.0", "EQ", *prices, None),
        ("BSE", trade_date, "A LTD ", "7.0", "q", *prices, None),
    ]


@example
def plan_ingest():
    all_dates = [day("2022-09-01") + timedelta(days=n) for n in range(750)]
    gaps = set(map(day, ["2022-09-12", "2022-09-13", "07-18", "07-19", "07-20"]))
    stored_quotes = [quote(date) for date in all_dates if date not in gaps]
    stored_quotes += [
        quote(date, exchange="BSE") for date in all_dates if date < day("09-12")
    ]
    holidays = [
        {"exchange": "BSE", "date": day(date)} for date in ("09-12", "09-12", "07-19")
    ]
    missing = [
        ("two_years", "2022-09-13"),
        ("two_years", "2024-07-18"),
        ("two_years", "2024-07-19"),
    ]
    missing.append(("last_weeks", "2024-07-19"))
    nse_rows = [
        (
            mode,
            "NSE",
            day(date),
            f"https://files.example/nse/{day(date):%Y%m%d}.csv.zip",
        )
        for mode, date in missing
    ]
    bse_row = ("BSE", day("09-13"), "https://files.example/bse/20240913.csv")
    expected = nse_rows + [
        (mode, *bse_row) for mode in ("update", "last_weeks", "two_years")
    ]
    return {"stored_quotes": stored_quotes, "exchange_holidays": holidays}, expected


SCRIP_CODES = [
    *(
        legacy_bse_quote(*row)
        for row in [
            ("01-02", "1"),
            ("03-01", "1.0"),
            ("02-01", "1", None),
            ("01-02", None),
        ]
    ),
    *(legacy_bse_quote("01-02", code) for code in "2345"),
    *(
        current_bse_quote("08-30", *row)
        for row in [
            ("1", "A", "ZZ1"),
            ("1.0", "A", "ZZ1"),
            ("2", "B", "ZZ2"),
            ("2", "C", "ZZ3"),
        ]
    ),
    *(
        current_bse_quote(trade_date, "3", "D", isin)
        for trade_date, isin in [("08-01", "ZZ9"), ("08-02", "ZZ4"), ("08-05", None)]
    ),
]


@example
def repair_audit():
    single_quote_stats = (1, day("01-02"), day("01-02"), 1000)
    return {"stored_quotes": SCRIP_CODES}, [
        ("1", "repaired", "A", "ZZ1", 3, day("01-02"), day("03-01"), 2000),
        ("2", "ambiguous", None, None, *single_quote_stats),
        *((code, "unmatched", None, None, *single_quote_stats) for code in "345"),
    ]


@example
def recover_unmatched_codes():
    entries = [
        ("a", "ZZ8", "bse", "4"),
        ("b", "ZZ7", "bse", "4"),
        ("c", None, "bse", "4"),
    ]
    entries += [("d", "ZZ6", "nse", "5"), ("e", "ZZ5", "bse", "3")]
    directory = [
        {"name": name, "isin": isin, "attrs": [{"label": label, "value": code}]}
        for name, isin, label, code in entries
    ]
    return {"stored_quotes": SCRIP_CODES, "company_directory": directory}, [
        ("2", "ZZ3", "quotes", 1),
        ("3", "ZZ4", "quotes", 1),
        ("4", "ZZ7", "directory", 1),
        ("5", None, "none", 1),
    ]


@example
def security_surge():
    def make_quote(symbol, trade_date, volume):
        return quote(
            trade_date, 1, volume, symbol=symbol, isin=f"ZZ{symbol}", alt_id=symbol
        )

    renamed = [
        quote("04-01", 1, 3_000_000),
        quote("07-01", 1, 6_000_000, symbol="BETA"),
        quote("03-28", 1, 9_000_000),
    ]
    doubled = [make_quote("D", "04-01", 4_000_000), make_quote("D", "07-01", 8_000_000)]
    stored_quotes = [
        *renamed,
        current_bse_quote("08-30", "9", "GAMMA", "ZZ1", 1, 1),
        *doubled,
        make_quote("NEW", "07-01", 9_000_000),
    ]
    return {"stored_quotes": stored_quotes}, [
        ("ZZ1", "BSE", "GAMMA", 3, 6_000_001, 3_000_000)
    ]


@example
def store_quality():
    stored_quotes = [
        quote("08-30"),
        quote("08-30", None, high=1, low=2),
        quote("08-30", high=None, low=None),
    ]
    stored_quotes += [
        quote("08-30", volume=None, symbol=None, high=9),
        quote("08-30", symbol="alpha"),
        quote("08-29"),
    ]
    return {"stored_quotes": stored_quotes}, [
        ("NSE", day("08-30"), 5, 1, 2, 2, 2),
        ("NSE", day("08-29"), 1, 0, 0, 0, 0),
    ]


@example
def dual_listing_comparison():
    nse_closes = [
        ("06-03", 10),
        ("07-01", 10),
        ("08-01", 10),
        ("08-01", 12),
        ("08-02", 0),
    ]
    bse_closes = [("07-02", 10), ("08-01", 15), ("08-02", 40)]
    stored_quotes = [quote(*row) for row in nse_closes] + [
        quote(*row, exchange="BSE", symbol="OTHER") for row in bse_closes
    ]
    return {"stored_quotes": stored_quotes}, [
        ("ZZ1", day("07-01"), 1000, 1000, 0, None, "NSE"),
        ("ZZ1", day("08-01"), 2200, 5500, 1, 3, "BSE"),
    ]


@example
def surge_threshold_sweep():
    # ALPHA's traded value grows exactly 4x and ends exactly on a threshold; B grows from zero, with no prior close.
    stored_quotes = [quote("06-03", 1, 500_000), quote("08-01", 2, 1_000_000)]
    stored_quotes += [
        quote("07-01", None, symbol="B"),
        quote("08-01", 1, 7_000_000, symbol="B"),
    ]
    expected = []
    for ratio, n_rising in [(2, 1), (3, 1), (4, 0), (5, 0)]:
        counts = [
            (500_000, 1 + n_rising, n_rising),
            (2_000_000, 1, 0),
            (6_000_000, 1, 0),
            (20_000_000, 0, 0),
        ]
        expected += [
            (day("08-01"), ratio, min_value, 2, *hit_counts)
            for min_value, *hit_counts in counts
        ]
    return {"stored_quotes": stored_quotes}, expected


@example
def directory_gaps():
    stored_quotes = [
        quote("08-29", symbol="Z"),
        quote("08-30", symbol="A"),
        quote("08-30", None, symbol="B"),
    ]
    stored_quotes += [
        quote("08-30", exchange="BSE", symbol="Y"),
        quote("08-30", isin="ZZ2"),
        quote("08-30", symbol=None),
    ]
    directory = [
        {"name": "known", "isin": "ZZ2"},
        {"name": "blank"},
        {"name": "small letters", "isin": "zz1"},
    ]
    return {"stored_quotes": stored_quotes, "company_directory": directory}, [
        ("ZZ1", "NSE", "B", day("08-30"), 3000)
    ]


@example
def distinct_listings():
    stored_quotes = [
        quote("08-29"),
        quote("08-30", exchange="BSE"),
        quote("08-30", isin=None),
    ]
    stored_quotes += [quote("08-30", symbol=symbol) for symbol in ("ALPHA ", None)]
    watchlist = companies(("x", "ALPHA"), ("y", "ALPHA"), ("z", None), ("z", "NEVER"))
    return {"stored_quotes": stored_quotes, "saved_watchlist": watchlist}, [
        ("ALPHA", "ZZ1", 2),
        ("ALPHA", None, 1),
    ]


@example
def listing_gaps():
    trading_day_quotes = [
        quote(day("07-01") + timedelta(days=n), symbol=None) for n in range(60)
    ]
    alpha_quotes = [
        quote(trade_date, None) for trade_date in ("07-01", "07-21", "07-21", "08-11")
    ]
    bse_quotes = [
        quote(trade_date, exchange="BSE") for trade_date in ("07-01", "08-29")
    ]
    return {"stored_quotes": trading_day_quotes + alpha_quotes + bse_quotes}, [
        (*ALPHA, day("07-21"), day("08-11"), 20)
    ]


@example
def listing_successors():
    other_listings = [
        ("OVERLAPS", "ZZ1", "02-01", "B"),
        ("C", "ZZ1", "03-01", None),
        ("B", "ZZ1", "03-01", None),
    ]
    other_listings += [
        ("ALPHA", "ZZ2", "04-01", None),
        ("P", PLACEHOLDER_ISIN, "01-02", None),
    ]
    other_listings.append(("Q", PLACEHOLDER_ISIN, "05-02", None))
    stored_quotes = [quote(trade_date) for trade_date in ("01-02", "02-01", "02-01")]
    stored_quotes += [
        quote(trade_date, symbol=symbol, isin=isin)
        for symbol, isin, trade_date, _ in other_listings
    ]
    return {"stored_quotes": stored_quotes}, [
        (*ALPHA, day("01-02"), day("02-01"), 2, "B", "ZZ2"),
        *(
            (
                "NSE",
                symbol,
                isin,
                day(trade_date),
                day(trade_date),
                1,
                next_symbol,
                None,
            )
            for symbol, isin, trade_date, next_symbol in other_listings
        ),
    ]


@example
def alert_forward_returns():
    closes = {
        "07-01": 8,
        "07-02": 0,
        "07-03": None,
        "07-04": 1,
        "07-05": 1,
        "07-08": 1,
        "07-09": 1,
        "07-10": 25,
    }
    stored_quotes = [quote(*row) for row in closes.items()] + [quote("07-01", 10)]
    history = [
        alert(run_date, None) for run_date in ("06-28", "07-03", "07-03", "07-04")
    ]
    return {"stored_quotes": stored_quotes, "alert_history": history}, [
        (day("06-28"), *ALPHA, None, None, None, None, None),
        (day("07-03"), *ALPHA, day("07-01"), 10, 2.5, None, None),
        (day("07-04"), *ALPHA, day("07-04"), 1, None, None, None),
    ]


@example
def top_traded_securities():
    stored_quotes = [quote("08-01", isin=f"ZZ{n:02d}") for n in range(24)] + [
        quote("08-01", isin="ZZ23", symbol="B")
    ]
    return {"stored_quotes": [*stored_quotes, quote("07-01", 0)]}, [
        (day("07-01"), 1, "ZZ1", 1, 0, None),
        (day("08-01"), 1, "ZZ23", 2, 2000, 0.08),
        *((day("08-01"), n + 2, f"ZZ{n:02d}", 1, 1000, 0.04) for n in range(19)),
    ]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    selector_rows = [
        {"field": field, "identifier": selector}
        for field, selector in SELECTORS.items()
    ]
    default_tables = dict.fromkeys(TABLE_SCHEMAS, ()) | {
        "page_selectors": selector_rows
    }
    root = tmp_path_factory.mktemp("examples")

    def run_example(name):
        tables, _ = EXAMPLES[name]()
        return rows(
            discover_queries()[name](
                spark, write_tables(root / name, **default_tables | tables)
            )
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_example, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    _, expected = EXAMPLES[name]()
    assert_same_rows(
        (list(row.values()) for row in outcomes[name].result()), map(list, expected)
    )
