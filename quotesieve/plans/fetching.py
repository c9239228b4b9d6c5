"""The only jobs that make HTTP requests. Responses are written to the job's own log or cache, never to its input."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.addresses import is_index_page, parse_index_position
from quotesieve.functions.dates import day_file_name
from quotesieve.functions.logic import is_true
from quotesieve.markets import EXCHANGES, INDEX_URL, Exchange
from quotesieve.operators.crawling import (
    get_index_seed_urls,
    index_coverage,
    is_fresh,
    filter_uncached,
)
from quotesieve.operators.day_files import SEGMENT_KEYS, add_fault_reason
from quotesieve.operators.directory import extract_index_links, get_new_links
from quotesieve.operators.extraction import build_statement_urls
from quotesieve.operators.fundamentals import (
    REPORT_SCHEMA,
    join_fundamentals,
    match_companies,
    add_statement_series,
)
from quotesieve.operators.joins import lookup_join
from quotesieve.operators.resolution import COMPANY_KEYS, SiteSnapshot, locate
from quotesieve.plans.directory import RefreshCounts, refresh_directory, write_if_absent
from quotesieve.schemas import BOOLEAN, INT, STRING, record
from quotesieve.session import (
    checkpoint,
    create_literal_df,
    new_scratch_path,
    write_table,
)
from quotesieve.sources.downloads import DownloadLog, PageCache
from quotesieve.sources.snapshots import SnapshotTable
from quotesieve.sources.web import ResponseSource

log = logging.getLogger(__name__)

_FETCH_RESULTS_SCHEMA = record(
    url=STRING, http_status=INT, error=STRING, stored=BOOLEAN, html_sha256=STRING
)


def download_day_files(
    planned_days: DataFrame,
    download_log: DownloadLog,
    source: ResponseSource,
    exchanges: Sequence[Exchange] = EXCHANGES,
) -> None:
    """Download the files for each planned ``(exchange, date, url)``, skipping those with a readable attempt logged."""
    days = planned_days.select(
        "exchange", day_file_name("date").alias("file_name"), "url"
    ).distinct()
    attempt_aggs = (
        F.max("try_no").alias("tries"),
        F.max("fetched_at").alias("last"),
        F.expr("bool_or(fault IS NULL) AS read"),
    )
    files = source.with_segments(days).join(
        download_log.read().groupBy(*SEGMENT_KEYS).agg(*attempt_aggs),
        SEGMENT_KEYS,
        "left",
    )
    pending_files = files.filter(~is_true(F.col("read"))).withColumn(
        "try_no", F.coalesce("tries", F.lit(0)) + 1
    )
    # The earliest readable attempt is the one used, so timestamps must keep increasing even under clock skew.
    monotonic_fetched_at = F.greatest(
        "fetched_at", F.expr("last + INTERVAL 1 MICROSECOND")
    )
    download_log.append(
        add_fault_reason(
            source.download(pending_files).withColumn(
                "fetched_at", monotonic_fetched_at
            ),
            exchanges,
        )
    )


class Crawl:
    """Fetches pages for one run. Each URL is requested at most once, and a failed request leaves the cache unchanged.

    A request succeeds if the response has status 200 and a non-empty body. ``outcomes`` has one row per request made
    so far. Pages are cached with their response time, or with ``now`` if given.
    """

    def __init__(
        self, cache: PageCache, source: ResponseSource, now: datetime | None = None
    ):
        self._cache = cache
        self._source = source
        self._now = now
        self.pages = cache.read()
        self.outcomes = create_literal_df(
            self.pages.sparkSession, [], _FETCH_RESULTS_SCHEMA
        )

    def fetch(self, urls: DataFrame) -> int:
        """Request each ``url`` in ``urls`` even if cached, update ``pages``, and return the number of pages stored."""
        pending_urls = (
            urls.select("url")
            .dropna()
            .distinct()
            .join(self.outcomes, "url", "left_anti")
        )
        is_success = is_true((F.col("http_status") == 200) & (F.length("content") > 0))
        html = F.when(is_success, F.make_valid_utf8(F.col("content").cast("string")))
        responses = (
            self._source.download(pending_urls)
            .withColumns({"stored": is_success, "html": html})
            .drop("content")
        )
        if self._now:
            responses = responses.withColumn("fetched_at", F.lit(self._now))
        responses_path = new_scratch_path(urls.sparkSession, "answers")
        responses = write_table(
            responses.withColumn("html_sha256", F.sha2("html", 256)), responses_path
        )
        self.outcomes = self.outcomes.union(
            responses.select(*_FETCH_RESULTS_SCHEMA.names)
        )
        n_requests, n_stored = responses.agg(F.count("*"), F.count_if("stored")).first()
        if n_stored < n_requests:
            log.warning(
                "%d of %d requests for pages failed; see %s",
                n_requests - n_stored,
                n_requests,
                responses_path,
            )
        if n_stored:
            self._cache.store(responses.filter("stored"))
            self.pages = self._cache.read()
        return n_stored


def fetch_company_pages(
    crawl: Crawl, links: DataFrame, directory: DataFrame, cached_too: bool = False
) -> DataFrame:
    """Fetch the pages of links whose name is not in the directory, and return the outcome of each request.

    Cached pages are skipped unless ``cached_too`` is set.
    """
    urls = get_new_links(links, directory).filter("url != ''").select("url").distinct()
    crawl.fetch(urls if cached_too else filter_uncached(urls, crawl.pages))
    return crawl.outcomes


def build_cache_report(crawl: Crawl) -> DataFrame:
    """Return every cached or requested URL with its ``action``: ``kept``, ``fetched`` or ``failed``."""
    action = (
        F.when(F.col("stored").isNull(), "kept")
        .when(F.col("stored"), "fetched")
        .otherwise("failed")
    )
    cached = crawl.pages.select("url", F.sha2("html", 256).alias("html_sha256"))
    joined = cached.join(crawl.outcomes.drop("html_sha256"), "url", "full")
    return joined.select("url", action.alias("action"), "http_status", "html_sha256")


def refresh_pages(
    crawl: Crawl, now: datetime, max_age: timedelta | None = None
) -> DataFrame:
    """Refetch the cached pages that have no content or are older than ``max_age``.

    Returns the whole cache with each page's ``action``: ``kept``, ``failed``, ``unchanged`` or ``changed``.
    """
    stale_pages = checkpoint(
        crawl.pages.filter(~is_fresh(now, max_age)).select(
            "url", F.sha2("html", 256).alias("before")
        )
    )
    crawl.fetch(stale_pages)
    action = (
        F.when(F.col("stored").isNull(), "kept")
        .when(~F.col("stored"), "failed")
        .when(F.col("html_sha256") == F.col("before"), "unchanged")
        .otherwise("changed")
    )
    return (
        crawl.pages.select(
            "url", "fetched_at", F.sha2("html", 256).alias("html_sha256")
        )
        .join(
            stale_pages.join(crawl.outcomes.drop("html_sha256"), "url"), "url", "left"
        )
        .select(
            "url", action.alias("action"), "http_status", "fetched_at", "html_sha256"
        )
    )


def fresh_report(crawl: Crawl, watchlist: DataFrame, site: SiteSnapshot) -> DataFrame:
    """Refetch the watchlist's company pages and the matched companies' statements, then build the report.

    ``n_failed`` counts a row's failed page requests. If it is nonzero, the row's figures are stale or missing.
    """
    crawl.fetch(locate(watchlist, site))
    companies = match_companies(watchlist, replace(site, pages=crawl.pages))
    crawl.fetch(build_statement_urls(companies))
    company_urls = F.array_distinct(
        F.array_append(parse_index_position(F.col("ratios_url"))["url"], F.col("url"))
    )
    requested_urls = companies.select(
        *COMPANY_KEYS, F.explode(company_urls).alias("url")
    )
    failed_urls = lookup_join(
        requested_urls,
        crawl.outcomes.filter("NOT stored").select("url"),
        ["url"],
        "inner",
    )
    failure_counts = failed_urls.groupBy(*COMPANY_KEYS).agg(
        F.count("*").cast("int").alias("n_failed")
    )
    fundamentals = add_statement_series(
        companies, replace(site, pages=crawl.pages)
    ).join(failure_counts, COMPANY_KEYS, "left")
    return (
        join_fundamentals(watchlist, fundamentals)
        .fillna({"n_failed": 0})
        .select(*REPORT_SCHEMA.names, "n_failed")
    )


def fetch_index(
    crawl: Crawl, index_url: str = INDEX_URL, follow_links: bool = False
) -> None:
    """Refetch each section's first page and all cached index pages, optionally following links to further ones."""
    cached_urls = crawl.pages.filter(is_index_page(index_url)).select("url")
    n_stored = crawl.fetch(
        get_index_seed_urls(cached_urls.sparkSession, index_url).union(cached_urls)
    )
    while follow_links and n_stored:
        n_stored = crawl.fetch(index_coverage(crawl.pages, index_url))


def recrawl_directory(
    crawl: Crawl,
    table: SnapshotTable,
    existing: DataFrame,
    staging_dir: str,
    index_url: str = INDEX_URL,
    follow_links: bool = False,
) -> RefreshCounts:
    """Refetch the index, fetch the pages of companies missing from ``existing``, and save the extended directory."""
    fetch_index(crawl, index_url, follow_links)
    links = write_if_absent(
        extract_index_links(crawl.pages, index_url), f"{staging_dir}/links"
    )
    crawl.fetch(get_new_links(links, existing).filter("url != ''"))
    return refresh_directory(table, links, crawl.pages, staging_dir, existing)
