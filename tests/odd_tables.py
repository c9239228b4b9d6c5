"""Generate small input tables of edge cases. All data, including the corrupt files and pages, is synthetic."""

import io
import random
import zipfile
from datetime import UTC, datetime, timedelta

from quotesieve.markets import INDEX_URL, PLACEHOLDER_ISIN
from quotesieve.operators.screens import ALL_SCREENS
from quotesieve.schemas import DAY_FILE_FIELDS
from tests.support import HEADER, alert, day, quote

# Dates on both sides of each boundary: retention, the 52-week window, months, quarters and BSE's layout change.
DATES = [
    day(text)
    for text in (
        "2023-02-16 2023-02-17 2023-03-02 2023-03-03 2023-07-31 2023-08-01 2023-08-31 2023-09-01 2023-10-16 "
        "2023-11-15 2023-12-29 01-31 02-01 02-29 03-28 04-01 04-15 05-15 05-31 06-07 06-10 06-28 07-01 07-05 07-08 "
        "07-24 07-31 08-01 08-20 08-27 08-28 08-29 08-30 09-02 09-03"
    ).split()
]
LAYOUT_CHANGE_DATE = day("07-08")
# The last two sort differently by code point than in UTF-16.
EDGE_CASE_SYMBOLS = [
    "GOLDETF",
    "ADANIX",
    "ETFCO",
    "adanix",
    " PAD ",
    "",
    "M&M",
    "A%s",
    "\uffeeX",
    "\U0001f600X",
]
VALID_NUMBERS = [
    "10",
    " 12.5 ",
    "0.00005",
    "-0.00005",
    "12.0",
    "-3",
    "007",
    "99999999999999.99994",
    "99999999999999.99995",
]
INVALID_NUMBERS = [
    None,
    "",
    "-",
    "nan",
    "12d",
    "1,200",
    "1e3",
    "+4",
    ".5",
    "5.",
    "\t7",
    "7\n",
    "\u0661",
    "1" * 22,
]
START = datetime(2024, 9, 1, tzinfo=UTC)


def _cell_selectors(row_selector):
    return " , ".join(f"{row_selector} td:nth-child({n})" for n in (4, 2, 6, 3, 5))


SELECTORS = {
    "market_cap": ".cap",
    "ratios_url": "#menu li:nth-child(2) a",
    "standalone_rnw": _cell_selectors("tr:nth-child(2)"),
    "standalone_de": _cell_selectors("tr:nth-child(3)"),
    "consolidated_rnw": _cell_selectors("tr:nth-child(3)"),
    "consolidated_de": _cell_selectors("tr:nth-child(4)"),
    "standalone_sr": _cell_selectors(".head+ tr"),
    "consolidated_sr": _cell_selectors(".head + tr"),
    "standalone_np": _cell_selectors("tr:nth-child(4)"),
    "consolidated_np": _cell_selectors("tr:nth-child(5)"),
}


def zipped(*members):
    """Return the bytes of a ZIP archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, content in enumerate(members):
            archive.writestr(f"{index}.csv", content)
    return buffer.getvalue()


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    symbols = EDGE_CASE_SYMBOLS + [f"{letter}SYMBOL" for letter in "BCDFGHJKNPRSTW"]
    companies = [
        (symbol, f"ZZE{n:09d}" if n % 5 else PLACEHOLDER_ISIN, str(700 + n))
        for n, symbol in enumerate(symbols)
    ]
    pages, links, directory, search_results = _site(rng, companies)
    watchlist = [
        row
        | {
            "date_str": rng.choice(
                ["20240830", "20240830", "20240828", "20240231", "latest"]
            )
        }
        for row in _alerts(rng, companies, 70)
    ]
    return {
        "stored_quotes": _stored_quotes(rng, companies),
        "day_files": _day_files(rng, companies),
        "raw_quotes": _raw_quotes(rng, companies),
        "legacy_quotes": _legacy_quotes(rng, companies),
        "exchange_holidays": [
            {"exchange": name, "date": day("09-05")} for name in ("BSE", "BSE", "nse")
        ],
        "alert_history": _add_nulls_and_duplicates(
            rng, _alerts(rng, companies, 70), ["isin", "symbol", "filter"]
        ),
        "saved_watchlist": _add_nulls_and_duplicates(
            rng, watchlist, ["isin", "exchange", "symbol", "filter", "date_str"]
        ),
        "site_pages": [
            {"url": url, "html": html, "fetched_at": _random_timestamp(rng)}
            for url, html in pages.items()
        ],
        "page_selectors": [
            {"field": field, "identifier": selector}
            for field, selector in SELECTORS.items()
        ],
        "company_links": _add_nulls_and_duplicates(rng, links, []),
        "company_directory": directory,
        "search_results": _add_nulls_and_duplicates(rng, search_results, ["url"]),
        "file_answers": _file_responses(rng, companies),
        "site_answers": _site_responses(rng, companies, pages),
    }


def _as_responses(rng, rows):
    """Shuffle the rows into responses with random delays and attempt numbers. Some share the same attempt."""
    attempts = [1, 1, 1, 2, 3]
    delays = [9, None, 2000, 2001]
    return [
        row
        | {
            "answer_id": index,
            "try_no": rng.choice(attempts),
            "delay_ms": rng.choice(delays),
        }
        for index, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _file_responses(rng, companies):
    path_templates = {"NSE": "nse/{file_name}.zip", "BSE": "bse/{file_name}"}
    files = _day_files(rng, companies)
    urls = [
        "https://files.example/" + path_templates[row["exchange"]].format(**row)
        for row in files
    ]
    return _as_responses(
        rng, [row | {"url": url} for row, url in zip(files, urls, strict=True)]
    )


def _site_responses(rng, companies, cached_pages):
    updated_pages, *_ = _site(
        rng, [("NEWCOMER", "ZZN000000001", "799"), *companies[1:]]
    )
    bodies = [
        (url, body)
        for url, html in updated_pages.items()
        for body in (html, html, rng.choice([cached_pages.get(url), ""]))
    ]
    statuses = [200] * 12 + [206, 404, 503, None]
    return _as_responses(
        rng,
        [
            {"url": url, "body": body, "http_status": rng.choice(statuses)}
            for url, body in bodies
        ],
    )


def _add_nulls_and_duplicates(rng, rows, nullable_cols, null_rate=0.03):
    """Return the rows in random order, with some values set to null and some rows duplicated."""
    rows = [
        row | {name: None for name in nullable_cols if rng.random() < null_rate}
        for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng):
    return START + timedelta(hours=rng.randrange(6))


def _stored_quotes(rng, companies):
    rows = []
    for index, (original_symbol, original_isin, code) in enumerate(companies):
        for exchange in ("NSE", "BSE"):
            trading_gap = range(3, 23 + index % 3) if index % 4 == 1 else ()
            for date_index, trade_date in enumerate(DATES):
                if (
                    date_index in trading_gap
                    or rng.random() < 0.12
                    or (exchange, trade_date) == ("BSE", DATES[-1])
                ):
                    continue
                symbol = (
                    f"{original_symbol}NEW"
                    if index % 6 == 2 and trade_date >= day("08-01")
                    else original_symbol
                )
                isin = (
                    f"ZZF{index:09d}"
                    if index % 6 in (2, 3) and trade_date >= day("08-28")
                    else original_isin
                )
                alt_id = code + rng.choice(["", "", ".0"])
                if trade_date < LAYOUT_CHANGE_DATE:
                    symbol, isin, alt_id = (
                        (symbol, isin, None)
                        if exchange == "NSE"
                        else (
                            f"{symbol} LTD ",
                            alt_id,
                            None,
                        )
                    )
                close = rng.choice(
                    [0, -1, *[rng.randrange(5, 12) + date_index // 8] * 30, "9.0001"]
                )
                volume = rng.choice(
                    [0, -50_000, *[int(10 ** rng.uniform(3, 6.5))] * 30]
                )
                identifiers = {
                    "symbol": symbol,
                    "isin": isin,
                    "alt_id": alt_id,
                    "exchange": exchange,
                }
                rows.append(
                    quote(
                        trade_date,
                        close,
                        volume,
                        high=rng.randrange(8, 16),
                        **identifiers,
                    )
                )
                if rng.random() < 0.05:
                    rows.append(
                        quote(trade_date, rng.choice([None, 30]), 1, **identifiers)
                    )
    rows = _add_nulls_and_duplicates(
        rng,
        rows,
        ["symbol", "isin", "alt_id", "open", "high", "low", "close", "volume"],
        0.015,
    )
    rows.append(
        quote(
            "09-02", symbol="TWIN", isin="ZZ2", exchange="BSE", alt_id=companies[11][2]
        )
    )
    rows += [
        quote(trade_date, symbol=companies[9][0], isin="ZZ3", alt_id=None)
        for trade_date in ("01-31", "07-24")
    ]
    return rows + [
        quote(trade_date, exchange=name)
        for name in ("nse", "", "A/B=C", "12")
        for trade_date in ("2023-02-16", "08-30")
    ]


def _random_quote_line(rng, companies, exchange):
    symbol, isin, code = rng.choice(companies)
    series = rng.choice(["EQ"] * 12 + ["eq", "A", "F", "MT", "E ", None])
    numbers = [
        rng.choice([text] * 120 + VALID_NUMBERS + INVALID_NUMBERS)
        for text in ("15", "25", "5", "20", "9000000")
    ]
    return [
        rng.choice([exchange] * 30 + ["NSE", "bse", None]),
        symbol,
        isin,
        code,
        series,
        *numbers,
    ]


def _raw_quotes(rng, companies):
    file_names = [
        "20240724.csv",
        "20240725.csv",
        "20240905.csv",
        "20240921.csv",
        "20241003.csv",
        "20241004.csv",
    ] * 3
    file_names += [
        "20221002.csv",
        "20221003.csv",
        "20240931.csv",
        "20240724 (1).csv",
        "20240724.CSV",
        "20240724.csv\n",
    ]
    rows = [
        {"file_name": rng.choice(file_names), "landed_at": _random_timestamp(rng)}
        | dict(
            zip(
                DAY_FILE_FIELDS,
                _random_quote_line(rng, companies, rng.choice(["NSE", "BSE"])),
                strict=True,
            )
        )
        for _ in range(500)
    ]
    return _add_nulls_and_duplicates(rng, rows, ["tckrsymb", "isin", "fininstrmid"])


def _legacy_quotes(rng, companies):
    rows = [
        {
            "file_name": rng.choice(
                ["20230215.csv", "20230216.csv", "20240725.csv", "2023021.csv"]
            ),
            "exchange": rng.choice(["NSE", "NSE", "BSE", "BSE", "MSE"]),
            "symbol": symbol,
            "series": rng.choice(["EQ", "EQ", "Q", "eq"]),
            "isin": isin,
            "sc_code": f"{code}.0",
            "sc_name": f"{symbol} LTD ",
            "sc_type": rng.choice(["Q", "Q", "EQ", "q", "B"]),
        }
        | {
            name: rng.choice(VALID_NUMBERS + INVALID_NUMBERS)
            for name in ("tottrdqty", "no_of_shrs", "open", "high", "low", "close")
        }
        for symbol, isin, code in companies * 4
    ]
    return _add_nulls_and_duplicates(
        rng, rows, ["symbol", "series", "sc_code", "sc_type"]
    )


def _day_files(rng, companies):
    def make_csv(exchange):
        column_order = rng.sample(range(11), 11)
        header = [*rng.choice([str, str.upper])(HEADER).split(","), "Remark"]
        lines = [header] + [
            [*_random_quote_line(rng, companies, exchange), 'a,"b"\r\nc']
            for _ in range(rng.choice([0, 6, 12, 12]))
        ]
        quoted = [
            ['"{}"'.format((line[n] or "").replace('"', '""')) for n in column_order]
            for line in lines
        ]
        records = [",".join(fields) for fields in quoted] + rng.sample(
            ["", "", "short,line", '""'], 2
        )
        return (
            rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(records)
        ).encode()

    def make_response(exchange):
        pack = zipped if exchange == "NSE" else lambda *members: members[-1]
        valid = pack(make_csv(exchange), make_csv(exchange))
        corrupt = [
            b"",
            None,
            b"<html>Busy</html>",
            zipped(make_csv(exchange))[:-30],
            pack(make_csv(exchange) + b"\xff"),
        ]
        failures = [
            (404, "not found", None),
            (503, None, valid),
            (None, "timeout", None),
            (None, "reset", None),
        ]
        return rng.choice(
            [(200, None, valid)] * 9
            + [(200, None, content) for content in corrupt]
            + failures
        )

    file_names = [
        f"202409{day_of_month:02d}.csv" for day_of_month in (3, 4, 5, 7, 10, 13, 16)
    ] + ["20240821.csv", "latest.csv"]
    attempts = [
        (exchange, name, segment, _random_timestamp(rng), *make_response(exchange))
        for exchange in ("NSE", "BSE")
        for name in file_names
        for segment in (0, 0, 0, 1, 1)
    ]
    attempts += [
        ("NSE", "20240911.csv", 0, START, 404, None, None),
        ("NSE", "20240911.csv", 1, START, None, "timeout", None),
    ]
    attempts += [
        ("BSE", "20240911.csv", 0, START, 404, None, None),
        ("BSE", "20240911.csv", 1, START, None, None, None),
    ]
    fields = (
        "exchange",
        "file_name",
        "segment",
        "fetched_at",
        "http_status",
        "error",
        "content",
    )
    return [
        {"file_id": index} | dict(zip(fields, values, strict=True))
        for index, values in enumerate(attempts)
    ]


def _alerts(rng, companies, count):
    labels = [screen.label for screen in ALL_SCREENS]
    labels += [
        labels[1].upper(),
        f"{labels[4]} (checked)",
        "150% volume over prior week",
    ]
    rows = []
    for symbol, isin, _ in rng.choices(companies, k=count):
        label = ", ".join(rng.sample(labels, rng.randint(1, 2)))
        exchange = rng.choice(["NSE", "BSE"])
        rows.append(
            alert(
                rng.choice(DATES[17:]),
                label,
                symbol=symbol,
                isin=isin,
                exchange=exchange,
            )
        )
    return rows


def _make_messy_html(rng, html):
    """Add quirks that browsers tolerate: omitted end tags, uppercase tags, and markup in scripts and comments."""
    for tag in rng.sample(["li", "td", "tr", "p"], rng.randint(0, 3)):
        html = html.replace(f"</{tag}>", "")
    for tag in rng.sample(["li", "td", "a", "span"], rng.randint(0, 2)):
        html = html.replace(f"<{tag}", f"<{tag.upper()}")
    ignored_markup = "<script>if (1 < 2) x = '<a class=\"bl_12 cap\" href=no>9</a></li>'</script><!-- <b class=cap>9</b> -->"
    return f"<!DOCTYPE html><html><body><br><img src=a.png>{rng.choice(['', ignored_markup])}{html}<hr></body></html>"


def _random_figure(rng):
    edge_cases = [
        "--",
        "nan",
        "4d",
        "12%",
        "(3.1)",
        "",
        "1e999",
        "1,23,456.50",
        "&nbsp;7 ",
        "<b>-2</b>.5",
        "+.5E1",
        "1e-9",
    ]
    return rng.choice(
        [*edge_cases, *(str(rng.randrange(5) * 10**7) for _ in range(20))]
    )


def _random_statement(rng):
    def make_table():
        rows = [
            "".join(
                f"<td>{_random_figure(rng)}</td>"
                for _ in range(rng.choice([3, 6, 6, 7]))
            )
            for _ in range(5)
        ]
        return f"<table><tr class='head x'>{'</tr><tr>'.join(rows[: rng.choice([2, 5, 5])])}</tr></table>"

    return rng.choice(
        [None, make_table() + make_table(), *[_make_messy_html(rng, make_table())] * 8]
    )


def _company_page(rng, symbol, isin, code, ratios_url, peer_url):
    items = [
        ("BSE:", code),
        (":NSE::", symbol.lower()),
        ("Sector:", "Old"),
        ("Sector:", "A &amp; B"),
        ("sector", ""),
    ]
    items.append(
        rng.choice(
            [("ISIN:", isin)] * 8 + [("ISIN:", ""), ("Isin:", isin), ("ISIN:", "ZZ9")]
        )
    )
    entries = [
        f"<li><span>{label}</span><p>{value}</p></li>"
        for label, value in rng.sample(items, len(items))
    ]
    entries.insert(rng.choice([2, 6, 6, 6, 6, 6]), "<li><span>Note</span></li>")
    link = rng.choice(
        [f'<a href="{ratios_url.replace("&x", "&amp;x")}">Ratios</a>'] * 9
        + ["<a>Ratios</a>"]
    )
    return _make_messy_html(
        rng,
        f'<p><span class="num cap">{_random_figure(rng)}</span> <i class=cap>1</i></p>'
        f'<div id="menu"><ul><li><a href="#top">Top</a></li><li>{link}</li></ul></div><a href={peer_url}>Peer</a>'
        '<div id="company_info"><ul class="comdetl"><li><span>Office:</span><p>Here</p></li></ul>'
        f'<ul class="wide comdetl">{"".join(entries)}</ul></div>'
        '<ul class="comdetl"><li><span>ISIN:</span><p>No</p></ul>',
    )


def _site(rng, companies):
    urls = [f"{INDEX_URL}trade/company/C{index:02d}" for index in range(len(companies))]
    pages, links, directory, search_results = {}, [], [], []
    for index, (url, (symbol, isin, code)) in enumerate(
        zip(urls, companies, strict=True)
    ):
        ratios_url = (
            f"https://site.example/c{index // 2}/ratiosVI/?from=ratiosVI&x=1&copy=2"
        )
        if index % 11 != 7:
            pages[url] = (
                None
                if index % 11 == 9
                else _company_page(rng, symbol, isin, code, ratios_url, urls[index - 1])
            )
        for statement_type in rng.sample(
            [
                "ratiosVI",
                "consolidated-ratiosVI",
                "results/yearly",
                "results/consolidated-yearly",
            ],
            3,
        ):
            pages[ratios_url.replace("ratiosVI", statement_type)] = _random_statement(
                rng
            )

        names = [f'{symbol}, "Sons" é', f"{symbol.lower()} ltd {index}"]
        for name in names:
            targets = [url, rng.choice([url, url, "", rng.choice(urls)])]
            links += [
                {"name": name, "url": target, "page_pos": 0, "link_pos": index}
                for target in targets
            ]
        for name in rng.sample(names, rng.choice([0, 1, 1, 1, 2])):
            labels = [
                ("bse", code),
                ("sector", "First"),
                ("sector", rng.choice(["Steel", "Steel", "Paper", None])),
            ]
            labels += rng.sample(
                [
                    ("Sector", "x"),
                    ("name", "y"),
                    ("a.b`c", "1\n2"),
                    ("", ""),
                    (None, "z"),
                    ("nse", None),
                ],
                2,
            )
            attrs = [{"label": label, "value": value} for label, value in labels] + [
                None
            ]
            entry = {
                "name": name,
                "url": rng.choice([url] * 6 + urls[:1]),
                "isin": rng.choice([isin] * 9 + [None]),
            }
            directory.append(entry | {"attrs": rng.choice([attrs] * 8 + [None, []])})

        search_terms = [
            f'"{isin}" {symbol}',
            f'"{symbol}" "{isin}"',
            f'"{symbol}" {isin}',
            f'{symbol} "{isin}"',
            f"{symbol} {isin}",
        ]
        for term in [f"{text} site:{INDEX_URL}" for text in search_terms] + [
            isin,
            symbol,
            symbol[:4],
            symbol[:3],
        ]:
            hits = rng.sample(
                [url, rng.choice(urls), f"{INDEX_URL}A", f"{INDEX_URL}AB"],
                rng.randint(0, 3),
            )
            search_results += [
                {"term": term, "rank": rng.choice([1, 1, 2, 5, 6]), "url": hit}
                for hit in hits
            ]

    for section in (
        "",
        "A",
        "A?page=2",
        "A?page=010",
        "Others",
        "a",
        "A?page=",
        "A?page=1234567890",
    ):
        anchors = [
            f"<a class='x bl_12' href='{link['url']}'>{link['name']}</a>"
            for link in rng.sample(links[:60], 6)
        ]
        anchors += [
            "<span class=bl_12>No address</span>",
            "<a class=bl_120 href=x>Other</a>",
            "<b class=bl_12 href></b>",
        ]
        cells = "".join(
            f"<td>{anchor}</td>" for anchor in rng.sample(anchors, len(anchors))
        )
        pages[INDEX_URL + section] = _make_messy_html(
            rng,
            f"<table><tr>{cells}</tr></table><a href='{INDEX_URL}A?page=3'>Next</a>",
        )
    pages[f"{INDEX_URL}B"] = None
    return pages, links, directory, search_results
