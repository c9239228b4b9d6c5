"""Queries that download day files and pages.

Unless a query is given another ``source``, such as a ``Downloader``, responses are replayed from the input tables
``file_answers`` and ``site_answers``. Replayed day file requests time out after two seconds; pages have no timeout.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.operators.day_files import SEGMENT_KEYS
from quotesieve.plans import fetching
from quotesieve.plans.reporting import write_watchlist_report
from quotesieve.queries import FETCH_TIME, UPDATE_DAY
from quotesieve.queries.ingest import plan_ingest
from quotesieve.session import checkpoint, new_scratch_path
from quotesieve.sources.directory import open_directory
from quotesieve.sources.downloads import DownloadLog, PageCache
from quotesieve.sources.site import read_site
from quotesieve.sources.tables import Tables
from quotesieve.sources.web import ResponseSource, RecordedResponses


def _crawl(
    tables: Tables, source: ResponseSource | None, now: datetime | None = None
) -> fetching.Crawl:
    cache = PageCache(
        tables.for_parsing("site_pages"), new_scratch_path(tables.spark, "pages")
    )
    return fetching.Crawl(
        cache, source or RecordedResponses(tables["site_answers"]), now
    )


def download_day_files(
    spark: SparkSession,
    data_dir: str,
    today: date = UPDATE_DAY,
    runs: int = 2,
    source: ResponseSource | None = None,
) -> DataFrame:
    """Download the missing day files and return the request log. Each run retries files that are still unreadable."""
    source = source or RecordedResponses(
        Tables(spark, data_dir)["file_answers"], timeout=2
    )
    download_plan = checkpoint(plan_ingest(spark, data_dir, today))
    log_dir = new_scratch_path(spark, "downloads")
    for _ in range(runs):
        fetching.download_day_files(download_plan, DownloadLog(spark, log_dir), source)
    digest = F.sha2("content", 256).alias("content_sha256")
    return (
        DownloadLog(spark, log_dir)
        .read()
        .select(*SEGMENT_KEYS, "try_no", "http_status", "error", digest)
    )


def fetch_company_pages(
    spark: SparkSession, data_dir: str, source: ResponseSource | None = None
) -> DataFrame:
    """Fetch the pages of all companies missing from the directory and return the page cache with request outcomes."""
    tables = Tables(spark, data_dir)
    crawl = _crawl(tables, source)
    fetching.fetch_company_pages(
        crawl, tables["company_links"], tables["company_directory"], cached_too=True
    )
    return fetching.build_cache_report(crawl)


def refresh_page_cache(
    spark: SparkSession,
    data_dir: str,
    now: datetime = FETCH_TIME,
    max_age: timedelta | None = timedelta(days=14),
    source: ResponseSource | None = None,
) -> DataFrame:
    """Refetch stale and failed pages and return the page cache, flagging the pages that changed."""
    return fetching.refresh_pages(
        _crawl(Tables(spark, data_dir), source, now), now, max_age
    )


def fresh_report(
    spark: SparkSession, data_dir: str, source: ResponseSource | None = None
) -> DataFrame:
    """Build the saved watchlist's report from refetched pages, with a count of failed requests per row."""
    tables = Tables(spark, data_dir)
    report_dir = new_scratch_path(spark, "reports")
    return write_watchlist_report(
        tables.path("saved_watchlist"),
        read_site(tables),
        report_dir,
        crawl=_crawl(tables, source),
    )


def recrawl_directory(
    spark: SparkSession, data_dir: str, source: ResponseSource | None = None
) -> DataFrame:
    """Refetch the index, add any new companies to the directory and return the saved result."""
    tables = Tables(spark, data_dir)
    store = open_directory(spark, new_scratch_path(spark, "directory"))
    existing_entries = tables.or_empty("company_directory")
    fetching.recrawl_directory(
        _crawl(tables, source),
        store,
        existing_entries,
        new_scratch_path(spark, "crawl"),
    )
    return store.read()
