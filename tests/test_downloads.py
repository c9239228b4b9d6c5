"""Tests for the download jobs, using a stubbed HTTP client. All URLs and responses are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.error import HTTPError, URLError

import pytest

from quotesieve.markets import INDEX_URL
from quotesieve.plans import fetching
from quotesieve.plans.daily import run_daily
from quotesieve.queries import fetching as queries
from quotesieve.queries.directory import pages_to_fetch
from quotesieve.settings import Settings
from quotesieve.sources.downloads import DownloadLog, PageCache
from quotesieve.sources.tables import Tables
from quotesieve.sources.web import Downloader, http_get
from tests import brute_force
from tests.odd_tables import SELECTORS, START, zipped
from tests.support import (
    assert_same_rows,
    collect_values,
    day,
    day_file,
    make_df,
    quote,
    read_table,
    rows,
    write_tables,
)


def make_stub_downloader(responses):
    """Return a downloader backed by a URL-to-response dict. A list value gives one response per attempt."""

    def get(url, timeout):
        response = responses.get(url, 404)
        response = response.pop(0) if isinstance(response, list) else response
        if response == "timeout":
            raise URLError(TimeoutError())
        if isinstance(response, int):
            raise HTTPError(url, response, "Refused", None, None)
        return response

    return Downloader(get, first_pause=0, tasks=2)


def test_http_get_rejects_non_http_urls():
    with pytest.raises(ValueError, match="not a web address"):
        http_get("file:///etc/hostname", 1)


def test_failed_downloads_are_isolated_and_retried_on_next_run(spark, tmp_path):
    urls = ["good", "good", "flaky", "slow", "dead", "known", "cached"]
    links_df = make_df(
        spark, "company_links", [{"name": url, "url": url} for url in urls]
    )
    directory_df = make_df(spark, "company_directory", [{"name": "known"}])
    input_dir = write_tables(
        tmp_path / "in", site_pages=[{"url": "cached", "html": "old"}, {"url": "slow"}]
    )
    original_bytes = Path(input_dir, "site_pages.parquet").read_bytes()
    cache = PageCache(Tables(spark, input_dir)["site_pages"], tmp_path / "pages")

    responses = {
        "good": b"caf\xc3\xa9 \xff",
        "flaky": [503, "timeout", b"at last"],
        "slow": "timeout",
        "dead": [404, b""],
    }
    result_df = fetching.fetch_company_pages(
        fetching.Crawl(cache, make_stub_downloader(responses)), links_df, directory_df
    )
    assert collect_values(result_df, "url", "http_status", "error") == [
        ("dead", 404, "refused"),
        ("flaky", 200, None),
        ("good", 200, None),
        ("slow", None, "timeout"),
    ]
    result_df = fetching.fetch_company_pages(
        fetching.Crawl(cache, make_stub_downloader({"slow": b"now"})),
        links_df,
        directory_df,
    )
    assert collect_values(result_df, "url") == ["dead", "slow"]
    assert Path(input_dir, "site_pages.parquet").read_bytes() == original_bytes
    assert collect_values(cache.read(), "url", "html") == [
        ("cached", "old"),
        ("flaky", "at last"),
        ("good", "café \ufffd"),
        ("slow", "now"),
    ]


def test_fetch_index_follows_pagination(spark, tmp_path):
    pages = {
        f"{INDEX_URL}A": f"<a href='{INDEX_URL}A?page=2'>next</a>".encode(),
        f"{INDEX_URL}A?page=2": b"<p>end",
    }
    cache = PageCache(make_df(spark, "site_pages", []), tmp_path)
    fetching.fetch_index(
        fetching.Crawl(cache, make_stub_downloader(pages)), follow_links=True
    )
    assert collect_values(cache.read(), "url") == sorted(pages)


def test_only_stale_and_failed_pages_are_refreshed(spark, tmp_path):
    now = datetime(2024, 9, 13, 18, tzinfo=UTC)
    cutoff = now - timedelta(days=14)
    before_cutoff = now - timedelta(days=14, microseconds=1)
    cached = [
        ("young", "a", cutoff),
        ("same", "a", before_cutoff),
        ("moved", "A", before_cutoff),
        ("blank", "a", before_cutoff),
    ]
    cached.append(("null", None, now))
    pages = [
        {"url": url, "html": html, "fetched_at": fetched_at}
        for url, html, fetched_at in cached
    ]
    input_dir = write_tables(tmp_path, site_pages=pages)
    downloader = make_stub_downloader(
        {url: b"" if url == "blank" else b"a" for url, _, _ in cached}
    )
    assert collect_values(
        queries.refresh_page_cache(spark, input_dir, source=downloader),
        "url",
        "action",
        "fetched_at",
    ) == [
        ("blank", "failed", before_cutoff),
        ("moved", "changed", now),
        ("null", "changed", now),
        ("same", "unchanged", now),
        ("young", "kept", cutoff),
    ]
    no_expiry_df = queries.refresh_page_cache(
        spark, input_dir, max_age=None, source=downloader
    )
    assert collect_values(no_expiry_df.filter("action != 'kept'"), "url") == ["null"]


def test_pages_to_fetch_includes_pages_older_than_max_age(spark, odd_dir):
    stale_urls = {
        row["url"]
        for row in read_table(odd_dir, "site_pages")
        if row["fetched_at"] < START + timedelta(hours=3)
    }
    reference = brute_force.SiteQueries(odd_dir)
    assert len(reference.pages_to_fetch(stale_urls)) > len(reference.pages_to_fetch())
    result_df = pages_to_fetch(
        spark, odd_dir, max_age=timedelta(hours=2), now=START + timedelta(hours=5)
    )
    assert_same_rows(result_df, reference.pages_to_fetch(stale_urls))


def test_download_skips_files_already_logged_as_valid(spark, tmp_path):
    urls_df = spark.sql("SELECT explode(array('2024-09-04', '2024-09-05')) AS url")
    planned_df = urls_df.selectExpr("'BSE' AS exchange", "DATE(url) AS date", "url")
    existing_df = make_df(spark, "day_files", [{"file_id": 7}])
    for response in (b"<html>", day_file("BSE"), 404):
        downloader = make_stub_downloader(
            {"2024-09-04": day_file("BSE"), "2024-09-05": response}
        )
        fetching.download_day_files(
            planned_df, DownloadLog(spark, tmp_path, existing_df), downloader
        )
    log = DownloadLog(spark, tmp_path, existing_df)
    attempts = sorted(
        rows(log.read()), key=lambda row: (row["file_name"], row["fetched_at"])
    )
    assert [(row["try_no"], row["fault"]) for row in attempts] == [
        (1, None),
        (1, "missing_columns"),
        (2, None),
    ]
    assert len(set(collect_values(log.day_files(), "file_id"))) == 4


def test_daily_job_downloads_missing_inputs(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        stored_quotes=[quote("05-15", 10, 1), quote("09-11", 10, 1)],
        company_directory=[{"name": "Alpha", "url": "alpha", "isin": "ZZ1"}],
        page_selectors=[
            {"field": field, "identifier": selector}
            for field, selector in SELECTORS.items()
        ],
    )
    responses = {
        "https://files.example/nse/20240913.csv.zip": zipped(day_file("NSE")),
        "alpha": b"Alpha <b class=cap>1,500</b><ul id=menu><li><li><a href=alpha/ratiosVI>Ratios</a></ul>",
        "alpha/ratiosVI": b"<table><tr><tr><td>Return<td>12.5<td>--<td>3</table>",
    }
    report_df = run_daily(
        spark,
        day("09-13"),
        input_dir,
        str(tmp_path / "out"),
        Settings(downloads=make_stub_downloader(responses)),
        online=True,
    )
    assert collect_values(report_df, "symbol", "market_cap", "standalone_rnw") == [
        ("ALPHA", 1500, [12.5, None, 3, None, None])
    ]
