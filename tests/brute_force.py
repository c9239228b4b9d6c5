"""Row-by-row Python reference implementations for queries that can't be expressed in SQL.

These are independent of the library's logic. Pages are parsed with the standard library's HTML parser.
"""

import csv
import io
import math
import re
import statistics
import zipfile
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from functools import cached_property
from hashlib import sha256
from html.parser import HTMLParser

from quotesieve.functions.dates import calendar_days
from quotesieve.markets import INDEX_URL
from quotesieve.operators.extraction import SERIES_FIELDS
from tests.support import HEADER, day, read_table, run_sql

FIELDS = HEADER.lower().split(",")
QUARTERLY = "200% value over prior quarter"
TWICE = "200% twice in 6 months"


def parse_file_records(attempt):
    """Parse a download attempt into records, or return None if it is unreadable."""
    if attempt["http_status"] != 200 or not attempt["content"]:
        return None
    try:
        content = attempt["content"]
        if attempt["exchange"] == "NSE":
            archive = zipfile.ZipFile(io.BytesIO(content))
            content = archive.read(archive.infolist()[-1])
        header, *lines = csv.reader(
            io.StringIO(content.decode("utf-8-sig"), newline="")
        )
    except (zipfile.BadZipFile, ValueError):
        return None
    header = [name.lower() for name in header]
    if not set(FIELDS) <= set(header):
        return None
    return [
        {
            name: dict(zip(header, line, strict=False)).get(name) or None
            for name in FIELDS
        }
        for line in lines
        if line
    ]


def select_response(responses, try_no=1):
    """Select the recorded response that a URL returns on attempt ``try_no``, defaulting to a 404."""
    eligible = (row for row in responses if row["try_no"] <= try_no)
    return min(
        eligible,
        key=lambda row: (-row["try_no"], row["answer_id"]),
        default={"http_status": 404},
    )


def digest(content):
    return (
        None
        if content is None
        else sha256(
            content.encode() if isinstance(content, str) else content
        ).hexdigest()
    )


def parse_day_files(attempts):
    parsed, seen = [], set()
    for attempt in sorted(
        attempts, key=lambda row: (row["fetched_at"], row["file_id"])
    ):
        segment, records = (
            attempt["exchange"],
            attempt["file_name"],
            attempt["segment"],
        ), parse_file_records(attempt)
        if records is not None and segment not in seen:
            seen.add(segment)
            parsed += [
                {
                    "file_id": attempt["file_id"],
                    "record_no": record_no,
                    "file_name": attempt["file_name"],
                    **record,
                }
                for record_no, record in enumerate(records, start=1)
            ]
    return parsed


def downloaded_quotes(folder):
    return run_sql(
        folder,
        "normalize_quotes",
        raw_quotes=parse_day_files(read_table(folder, "day_files")),
    )


def updated_store(folder):
    pending = {
        (row["exchange"], row["date"])
        for row in run_sql(folder, "plan_ingest")
        if row["mode"] == "update"
    }
    added = [
        row
        for row in downloaded_quotes(folder)
        if (row["exchange"], row["date"]) in pending
    ]
    return [
        row
        for row in read_table(folder, "stored_quotes") + added
        if row["date"] >= day("2023-03-03")
    ]


def replay_alerts(folder, run_dates, history):
    """Replay the daily watchlist for each run date in chronological order."""
    # Placeholder rows without a listing register each run date with the SQL definition and have no other effect.
    stored = read_table(folder, "stored_quotes") + [
        {"exchange": "NSE", "date": date} for date in run_dates
    ]
    hits = defaultdict(lambda: defaultdict(set))
    for hit in run_sql(folder, "daily_screen_hits", stored_quotes=stored):
        hits[hit["run_date"]][hit["isin"], hit["exchange"], hit["symbol"]].add(
            hit["screen"]
        )
    reported, alerts = defaultdict(list), []
    for row in history:
        reported[row["isin"], row["exchange"], row["symbol"]].append(
            (row["run_date"], row["filter"] or "")
        )
    for run_date in sorted(run_dates):
        month_start = run_date.replace(day=1)
        quarter_start = month_start.replace(month=(run_date.month - 1) // 3 * 3 + 1)
        alert_by_isin = {}
        for listing, screens in sorted(hits[run_date].items()):
            labels = [
                label
                for screen, label, since in (
                    ("quarterly_surge", QUARTERLY, quarter_start),
                    ("twice_in_6_months", TWICE, month_start),
                )
                if screen in screens
                and not any(
                    date >= since and label in text for date, text in reported[listing]
                )
            ]
            if labels:
                alert_by_isin[listing[0]] = listing, ", ".join(labels)
        for (isin, exchange, symbol), labels in alert_by_isin.values():
            if not symbol.endswith("ETF") and not symbol.startswith(
                ("ADANI", "RELIANCE", "KOTHARI")
            ):
                reported[isin, exchange, symbol].append((run_date, labels))
                key = {"isin": isin, "exchange": exchange, "symbol": symbol}
                alerts.append(
                    {
                        "run_date": run_date,
                        **key,
                        "filter": labels,
                        "date_str": f"{run_date:%Y%m%d}",
                    }
                )
    return alerts


def classify_attempt(attempt):
    return (
        "read"
        if parse_file_records(attempt) is not None
        else "not_found" if attempt["http_status"] == 404 else "failed"
    )


def sessionize_downloads(attempts, gap=timedelta(minutes=30)):
    sessions = []
    for row in sorted(attempts, key=lambda row: (row["exchange"], row["fetched_at"])):
        exchange = row["exchange"]
        fetched_at = row["fetched_at"].replace(tzinfo=UTC)
        if (
            not sessions
            or sessions[-1]["exchange"] != exchange
            or fetched_at - sessions[-1]["last_at"] > gap
        ):
            counts = {"n_read": 0, "n_not_found": 0, "n_failed": 0, "outage": True}
            sessions.append(
                {"exchange": exchange, "first_at": fetched_at, "last_at": fetched_at}
                | counts
            )
        sessions[-1]["last_at"] = fetched_at
        sessions[-1][f"n_{classify_attempt(row)}"] += 1
        sessions[-1]["outage"] &= classify_attempt(row) == "failed"
    return sessions


def match_download_retries(attempts, deadline=timedelta(hours=1)):
    join_keys = ("exchange", "file_name", "segment")
    attempts = [
        row | {"fetched_at": row["fetched_at"].replace(tzinfo=UTC)} for row in attempts
    ]
    outcomes = {"read": "recovered", "not_found": "not_found", "failed": "failed_again"}
    for failure in (row for row in attempts if classify_attempt(row) == "failed"):
        retries = [
            row
            for row in attempts
            if timedelta(0) < row["fetched_at"] - failure["fetched_at"] <= deadline
            and all(row[name] == failure[name] for name in join_keys)
        ]
        retry = min(
            retries, key=lambda row: (row["fetched_at"], row["file_id"]), default={}
        )
        yield {
            name: failure[name] for name in ("file_id", *join_keys, "fetched_at")
        } | {
            "retry_id": retry.get("file_id"),
            "retried_at": retry.get("fetched_at"),
            "outcome": outcomes[classify_attempt(retry)] if retry else "not_retried",
        }


def reconciled_alerts(saved, replayed):
    join_keys = ("run_date", "exchange", "symbol", "isin")
    filters_by_key = defaultdict(lambda: ([], []))
    for side, alerts in enumerate((saved, replayed)):
        for row in alerts:
            filters_by_key[tuple(row[name] for name in join_keys)][side].append(
                row["filter"] or ""
            )
    for key, (old, new) in filters_by_key.items():
        before, after = (
            Counter(filter(None, ", ".join(texts).split(", "))) for texts in (old, new)
        )
        is_same = len(old) == len(new) and before == after
        yield dict(zip(join_keys, key, strict=True)) | {
            "status": (
                "saved_only"
                if not new
                else "replayed_only" if not old else "same" if is_same else "differs"
            ),
            "n_saved": len(old),
            "n_replayed": len(new),
            "shared": sorted((before & after).elements()),
            "only_saved": sorted((before - after).elements()),
            "only_replayed": sorted((after - before).elements()),
        }


def label_changes(reconciled):
    for row in reconciled:
        alert = {name: row[name] for name in ("run_date", "exchange", "symbol", "isin")}
        for change, column in (
            ("kept", "shared"),
            ("withdrawn", "only_saved"),
            ("added", "only_replayed"),
        ):
            yield from (
                alert | {"label": label, "change": change} for label in row[column]
            )


class LoadQueries:
    """Reference results for the day-file and multi-date queries. Each public method is named after its query."""

    def __init__(self, folder):
        self._folder = folder
        self._attempts = read_table(folder, "day_files")
        self._days = {
            (row["exchange"], row["date"])
            for row in read_table(folder, "stored_quotes")
        }

    def read_day_files(self):
        return parse_day_files(self._attempts)

    def update_quote_store(self):
        return updated_store(self._folder)

    def stream_quotes(self):
        return downloaded_quotes(self._folder)

    def download_day_files(self):
        responses = defaultdict(lambda: defaultdict(list))
        for row in read_table(self._folder, "file_answers"):
            responses[row["url"]][row["segment"]].append(row)
        planned = {
            (row["exchange"], row["date"], row["url"])
            for row in run_sql(self._folder, "plan_ingest")
        }
        for exchange, date, url in planned:
            for segment, recorded in (responses[url] or {0: []}).items():
                file = {
                    "exchange": exchange,
                    "file_name": f"{date:%Y%m%d}.csv",
                    "segment": segment,
                }
                for try_no in (1, 2):
                    response = select_response(recorded, try_no)
                    error = (
                        "timeout" if (response.get("delay_ms") or 0) > 2000 else None
                    )
                    error = error or (
                        "reset" if response["http_status"] is None else None
                    )
                    status, content = (
                        (None, None)
                        if error
                        else (response["http_status"], response.get("content"))
                    )
                    outcome = {"try_no": try_no, "http_status": status, "error": error}
                    yield file | outcome | {"content_sha256": digest(content)}
                    if (
                        parse_file_records(file | outcome | {"content": content})
                        is not None
                    ):
                        break

    def prune_and_restore(self):
        initial = read_table(self._folder, "stored_quotes")
        pruned = [row for row in initial if row["date"] >= day("2023-03-23")]
        existing_days = {(row["exchange"], row["date"]) for row in pruned}
        legacy = [
            row
            for row in run_sql(self._folder, "normalize_legacy_quotes")
            if row["series"] == "EQ"
        ]
        restored = pruned + [
            row for row in legacy if (row["exchange"], row["date"]) not in existing_days
        ]
        final = [row for row in restored if row["date"] >= day("2022-10-06")]
        for run_no, snapshot in enumerate((initial, pruned, restored, final), start=1):
            quotes_by_day = defaultdict(list)
            for row in snapshot:
                quotes_by_day[row["exchange"], row["date"]].append(
                    (row["volume"] or 0, row["close"] or 0)
                )
            for (exchange, date), quotes in quotes_by_day.items():
                sums = {
                    "volume": sum(n for n, _ in quotes),
                    "value": sum(n * close for n, close in quotes),
                }
                yield {
                    "run_no": run_no,
                    "exchange": exchange,
                    "date": date,
                    "n_rows": len(quotes),
                } | sums

    def ingest_status(self):
        days = run_sql(self._folder, "business_days")
        return [
            self._status(**row)
            for row in days
            if day("07-19") <= row["date"] <= day("09-13")
        ]

    def _status(self, exchange, date):
        file_key = (exchange, f"{date:%Y%m%d}.csv")
        attempts = [
            row
            for row in self._attempts
            if (row["exchange"], row["file_name"]) == file_key
        ]
        parsed_segments = {
            row["segment"] for row in attempts if parse_file_records(row) is not None
        }
        statuses = {
            "already_present": (exchange, date) in self._days,
            "loaded": parsed_segments,
            "not_tried": not attempts,
            "no_data": all(
                row["http_status"] == 404 or row["error"] == "timeout"
                for row in attempts
            ),
            "failed": True,
        }
        return {
            "exchange": exchange,
            "date": date,
            "status": next(filter(statuses.get, statuses)),
            "n_attempts": len(attempts),
            "n_segments": len({row["segment"] for row in attempts}),
            "n_segments_read": len(parsed_segments),
        }

    def replay_watchlists(self):
        history = [
            row
            for row in read_table(self._folder, "alert_history")
            if row["run_date"] < day("06-10")
        ]
        return replay_alerts(
            self._folder, calendar_days(day("06-10"), day("08-30")), history
        )

    def reconcile_alerts(self):
        history = read_table(self._folder, "alert_history")
        saved = [
            row for row in history if day("06-10") <= row["run_date"] <= day("08-30")
        ]
        return reconciled_alerts(saved, self.replay_watchlists())

    def alert_label_changes(self):
        return label_changes(self.reconcile_alerts())

    def stream_download_outages(self):
        return sessionize_downloads(self._attempts)

    def stream_download_retries(self):
        return match_download_retries(self._attempts)

    def stream_alerts(self):
        return replay_alerts(self._folder, {date for _, date in self._days}, [])


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.parent = parent
        self.content = []
        self.attrs = {name: value or "" for name, value in reversed(attrs)}
        self.before = parent.children() if parent else []

    def children(self):
        return [item for item in self.content if isinstance(item, Node)]

    def text(self):
        return "".join(
            item if isinstance(item, str) else item.text() for item in self.content
        )

    def walk(self):
        for child in self.children():
            yield child
            yield from child.walk()

    def matches(self, selector_parts):
        *rest, last = selector_parts
        classes = [f".{name}" for name in self.attrs.get("class", "").split()]
        simple_selectors = {
            self.tag,
            f"#{self.attrs.get('id')}",
            f":nth-child({len(self.before) + 1})",
            *classes,
        }
        if not set(re.findall(r"[.#:]?[^.#:]+", last)) <= simple_selectors:
            return False
        if rest[-1:] == ["+"]:
            return bool(self.before) and self.before[-1].matches(rest[:-1])
        ancestor = self.parent
        while rest and ancestor and not ancestor.matches(rest):
            ancestor = ancestor.parent
        return not rest or ancestor is not None

    def select(self, selector):
        alternatives = [
            text.replace("+", " + ").split() for text in selector.split(",")
        ]
        return [node for node in self.walk() if any(map(node.matches, alternatives))]


class TreeBuilder(HTMLParser):
    ENDS = {
        "li": ("li", "p", "span"),
        "td": ("td", "th"),
        "th": ("td", "th"),
        "tr": ("td", "th", "tr"),
        "div": ("p",),
    }

    def __init__(self, html):
        super().__init__()
        self.root = self.current = Node("", [], None)
        # Unlike browsers, HTMLParser may decode "&copy" in a URL as an entity, so escape it first.
        self.feed((html or "").replace("&copy=", "&amp;copy="))

    def handle_starttag(self, tag, attrs):
        while self.current.tag in self.ENDS.get(tag, ()):
            self.current = self.current.parent
        node = Node(tag, attrs, self.current)
        self.current.content.append(node)
        if tag not in ("br", "hr", "img", "meta"):
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.current = node.parent

    def handle_data(self, data):
        self.current.content.append(data)


def parse_number(node):
    text = node.text().replace(",", "").strip()
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE") and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def index_position(url):
    match = re.fullmatch(
        re.escape(INDEX_URL) + r"([A-Z]?|Others)(\?page=[0-9]{1,9})?", url
    )
    sections = ["", *"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "Others"]
    return match and (sections.index(match[1]), int(match[2][6:]) if match[2] else 1)


class SiteQueries:
    """Reference results for the page queries over an input folder. Each public method is named after its query."""

    def __init__(self, folder, html=None):
        self._folder = folder
        self._html = html or {
            row["url"]: row["html"] for row in read_table(folder, "site_pages")
        }
        self._trees = defaultdict(
            lambda: Node("", [], None),
            {url: TreeBuilder(html).root for url, html in self._html.items()},
        )
        self._rules = {
            row["field"]: row["identifier"]
            for row in read_table(folder, "page_selectors")
        }
        self._directory = read_table(folder, "company_directory")
        self._links = sorted(
            {(row["name"], row["url"]) for row in read_table(folder, "company_links")}
        )
        self._unseen = [
            link
            for link in self._links
            if link[0] not in {row["name"] for row in self._directory}
        ]

    def _details(self, url):
        details = {}
        try:
            for item in (
                self._trees[url]
                .select("#company_info")[0]
                .select(".comdetl")[-1]
                .select("li")
            ):
                details[item.select("span")[0].text().strip(":")] = item.select("p")[
                    0
                ].text()
        except IndexError:
            pass
        return details

    def _entries(self, links):
        entries = {}
        for name, url in sorted(links, reverse=True):
            details = self._details(url)
            if "ISIN" in details:
                attr_pairs = sorted(
                    (label.lower(), value)
                    for label, value in details.items()
                    if label != "ISIN"
                )
                attrs = [
                    {"label": label, "value": value} for label, value in attr_pairs
                ]
                entries[name] = {
                    "name": name,
                    "url": url,
                    "isin": details["ISIN"],
                    "attrs": attrs,
                }
        return list(entries.values())

    @cached_property
    def _facts(self):
        facts = {}
        for url, html in self._html.items():
            if self._rules["market_cap"].replace(".", "") in (html or ""):
                caps, links = (
                    self._trees[url].select(self._rules[field])
                    for field in ("market_cap", "ratios_url")
                )
                facts[url] = (
                    parse_number(caps[0]) if caps else None,
                    links[0].attrs.get("href") if links else None,
                )
        return facts

    @cached_property
    def _series(self):
        series = {}
        for ratios_url in {link for _, link in self._facts.values()} - {None}:
            for field in SERIES_FIELDS:
                prefix = "consolidated-" if field.startswith("consolidated") else ""
                page_path = (
                    f"{prefix}ratiosVI"
                    if field.endswith(("rnw", "de"))
                    else f"results/{prefix}yearly"
                )
                url = ratios_url.replace("ratiosVI", page_path)
                cells = self._trees[url].select(self._rules[field])
                series[ratios_url, field] = {
                    "ratios_url": ratios_url,
                    "field": field,
                    "url": url,
                    "n_cells": None if self._html.get(url) is None else len(cells),
                    "figures": ([parse_number(cell) for cell in cells] + [None] * 5)[
                        :5
                    ],
                }
        return series

    def _figures(self, ratios_url, field):
        return (
            [None] * 5
            if ratios_url is None
            else self._series[ratios_url, field]["figures"]
        )

    def company_page_facts(self):
        return [
            {"url": url, "market_cap": cap, "ratios_url": link}
            for url, (cap, link) in self._facts.items()
        ]

    def statement_series(self):
        return list(self._series.values())

    def selector_health(self):
        for field in SERIES_FIELDS:
            series = [row for row in self._series.values() if row["field"] == field]
            counts = [row["n_cells"] for row in series]
            yield {
                "field": field,
                "n_wanted": len(counts),
                "n_no_page": counts.count(None),
                "n_no_match": counts.count(0),
                "n_short": sum(count in (1, 2, 3, 4) for count in counts),
                "n_full": counts.count(5),
                "n_over": sum((count or 0) > 5 for count in counts),
                "n_bad_cells": sum(
                    row["figures"][: row["n_cells"] or 0].count(None) for row in series
                ),
            }

    def fundamentals_report(self, watchlist=None):
        watchlist = (
            read_table(self._folder, "saved_watchlist")
            if watchlist is None
            else watchlist
        )
        cached = [{"url": url, "html": html} for url, html in self._html.items()]
        resolved = run_sql(
            self._folder,
            "resolve_company_urls",
            saved_watchlist=watchlist,
            site_pages=cached,
        )
        pages = {
            (row["isin"], row["symbol"]): (row["url"], row["valid"]) for row in resolved
        }
        for row in watchlist:
            url, valid = pages.get((row["isin"], row["symbol"]), (None, False))
            cap, link = self._facts[url] if valid else (None, None)
            status = (
                "no_url"
                if url is None
                else "invalid_page" if not valid else "no_market_cap"
            )
            yield (
                {
                    name: row[name]
                    for name in ("symbol", "isin", "exchange", "filter", "date_str")
                }
                | {
                    "url": url,
                    "status": status if cap is None else "matched",
                    "market_cap": cap,
                }
                | {
                    field: None if cap is None else self._figures(link, field)
                    for field in SERIES_FIELDS
                }
            )

    def trial_report(self):
        watchlist = read_table(self._folder, "saved_watchlist")
        watchlist.sort(
            key=lambda row: [(value is None, value or "") for value in row.values()]
        )
        return self.fundamentals_report(watchlist[:50])

    def daily_run(self):
        store = updated_store(self._folder)
        return self.fundamentals_report(
            run_sql(self._folder, "daily_watchlist", day("09-13"), stored_quotes=store)
        )

    def sector_fundamentals(self):
        companies = []
        for row in self._directory:
            cap, link = self._facts.get(row["url"], (None, None))
            sector = (
                [None]
                + [
                    pair["value"]
                    for pair in row["attrs"] or []
                    if pair and pair["label"] == "sector"
                ]
            )[-1]
            if cap is not None:
                dims = {
                    "name": row["name"],
                    "isin": row["isin"],
                    "sector": "unknown" if sector is None else sector,
                }
                companies.append(
                    dims
                    | {
                        "market_cap": cap,
                        "rnw": self._figures(link, "standalone_rnw")[0],
                    }
                )
        for company in companies:
            peers = [peer for peer in companies if peer["sector"] == company["sector"]]
            returns = [peer["rnw"] for peer in peers if peer["rnw"] is not None]
            rank = 1 + sum(peer["market_cap"] > company["market_cap"] for peer in peers)
            yield company | {
                "cap_rank": rank,
                "sector_median_rnw": statistics.median(returns) if returns else None,
            }

    def crawl_company_index(self):
        links = [
            (*index_position(url), position, node.attrs["href"], node.text())
            for url in filter(index_position, self._html)
            for position, node in enumerate(
                node
                for node in self._trees[url].select(".bl_12")
                if "href" in node.attrs
            )
        ]
        first_link_by_name = {
            name: {
                "name": name,
                "url": url,
                "section_pos": section,
                "page_no": page,
                "link_pos": position,
            }
            for section, page, position, url, name in sorted(links, reverse=True)
        }
        return list(first_link_by_name.values())

    def company_details(self):
        for name, url in self._links:
            yield from (
                {"name": name, "url": url, "label": key, "value": text}
                for key, text in self._details(url).items()
            )

    def refresh_directory(self):
        return [row | {"added": False} for row in self._directory] + [
            row | {"added": True} for row in self._entries(self._unseen)
        ]

    def rebuild_directory(self):
        return self._entries(
            (row["name"], row["url"]) for row in self.crawl_company_index()
        )

    def stream_directory_updates(self):
        return [
            {name: row[name] for name in ("name", "url", "isin", "added")}
            for row in self.refresh_directory()
        ]

    def stream_alert_reports(self):
        alerts = read_table(self._folder, "alert_history")
        return [
            {"run_date": alert["run_date"]} | report_row
            for alert, report_row in zip(
                alerts, self.fundamentals_report(alerts), strict=True
            )
        ]

    def directory_audit(self):
        for row in self._directory:
            isin = self._details(row["url"]).get("ISIN")
            status = (
                "no_isin_on_page"
                if not isin
                else "ok" if isin == row["isin"] else "differs"
            )
            same_isin_names = [
                other["name"]
                for other in self._directory
                if other["isin"] == row["isin"]
            ]
            yield {
                "name": row["name"],
                "isin": row["isin"],
                "page_isin": isin,
                "status": "no_page" if self._html.get(row["url"]) is None else status,
                "shadowed": row["isin"] is not None
                and max(same_isin_names) > row["name"],
            }

    def pages_to_fetch(self, stale=()):
        resolved = run_sql(self._folder, "resolve_company_urls")
        links = {self._facts[row["url"]][1] for row in resolved if row["valid"]}
        reasons = {url: "directory" for _, url in self._unseen}
        reasons |= {
            row["url"]: "statement"
            for row in self._series.values()
            if row["ratios_url"] in links
        }
        reasons |= {row["url"]: "company" for row in resolved}
        missing = [
            url
            for url in reasons
            if url and (self._html.get(url) is None or url in stale)
        ]
        return [
            {"url": url, "reason": reasons[url], "retry": url in self._html}
            for url in missing
        ]

    def crawl_depth(self):
        outlinks = {
            url: {node.attrs.get("href") for node in self._trees[url].select("a")}
            & (self._html.keys() - {url})
            for url in self._html
        }
        queue = list(filter(index_position, self._html))
        depths = dict.fromkeys(queue, 0)
        for url in queue:
            for target in outlinks[url] - depths.keys():
                depths[target] = depths[url] + 1
                queue.append(target)
        for url in self._html:
            yield {
                "url": url,
                "depth": depths.get(url),
                "n_inbound": sum(url in links for links in outlinks.values()),
            }

    @cached_property
    def _answers(self):
        responses = defaultdict(list)
        for row in read_table(self._folder, "site_answers"):
            responses[row["url"]].append(row)
        return responses

    def _request(self, url):
        """Return the HTTP status and body of the first attempt. The body is None on failure or if empty."""
        response = select_response(self._answers[url])
        return (
            response["http_status"],
            response["http_status"] == 200 and response["body"] or None,
        )

    def pages_after_fetching(self, urls):
        return self._html | {
            url: body for url in urls if (body := self._request(url)[1])
        }

    def _after_fetching(self, urls):
        return SiteQueries(self._folder, self.pages_after_fetching(urls))

    def _statement_urls(self, row):
        link = self._facts[row["url"]][1] if row["status"] == "matched" else None
        return (
            set()
            if link is None
            else {self._series[link, field]["url"] for field in SERIES_FIELDS}
        )

    def fetch_company_pages(self):
        requested = {url for _, url in self._unseen if url}
        for url in requested | self._html.keys():
            status, body = self._request(url) if url in requested else (None, None)
            action = "kept" if url not in requested else "fetched" if body else "failed"
            html_hash = digest(body or self._html.get(url))
            yield {
                "url": url,
                "action": action,
                "http_status": status,
                "html_sha256": html_hash,
            }

    def refresh_page_cache(self):
        now = datetime(2024, 9, 13, 18, tzinfo=UTC)
        for row in read_table(self._folder, "site_pages"):
            url = row["url"]
            html = row["html"]
            fetched_at = row["fetched_at"].replace(tzinfo=UTC)
            is_stale = html is None or fetched_at < now - timedelta(days=14)
            status, body = self._request(url) if is_stale else (None, None)
            action = (
                "kept"
                if not is_stale
                else (
                    "failed" if not body else "unchanged" if body == html else "changed"
                )
            )
            page = {
                "fetched_at": now if body else fetched_at,
                "html_sha256": digest(body or html),
            }
            yield {"url": url, "action": action, "http_status": status} | page

    def fresh_report(self):
        site = self._after_fetching(
            {row["url"] for row in self.fundamentals_report()} - {None}
        )
        site = site._after_fetching(
            set().union(*map(site._statement_urls, site.fundamentals_report()))
        )
        for row in site.fundamentals_report():
            urls = site._statement_urls(row) | {row["url"]} - {None}
            yield row | {"n_failed": sum(not self._request(url)[1] for url in urls)}

    def recrawl_directory(self):
        sections = [
            INDEX_URL + name for name in ["", *"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "Others"]
        ]
        site = self._after_fetching([*sections, *filter(index_position, self._html)])
        known = {row["name"] for row in self._directory}
        new_links = [
            (row["name"], row["url"])
            for row in site.crawl_company_index()
            if row["name"] not in known
        ]
        added = site._after_fetching([url for _, url in new_links if url])._entries(
            new_links
        )
        return [row | {"added": False} for row in self._directory] + [
            row | {"added": True} for row in added
        ]
