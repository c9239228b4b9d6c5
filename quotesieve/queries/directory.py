"""Queries that build and validate the company directory and the page cache."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.operators import crawling, directory
from quotesieve.plans import directory as jobs
from quotesieve.queries import FETCH_TIME
from quotesieve.queries.history import open_history
from quotesieve.session import new_scratch_path, write_table
from quotesieve.sources.directory import (
    open_directory,
    read_directory_csv,
    write_directory_csv,
)
from quotesieve.sources.directory_json import write_directory_json
from quotesieve.sources.page_archive import PageArchive
from quotesieve.sources.site import read_site
from quotesieve.sources.tables import Tables


def crawl_company_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, write and return the first link for each company name on the index pages."""
    links = directory.extract_index_links(
        Tables(spark, data_dir).for_parsing("site_pages")
    )
    return write_table(links, new_scratch_path(spark, "links"))


def company_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the labelled details from every linked company page."""
    tables = Tables(spark, data_dir)
    details = directory.extract_link_details(
        tables["company_links"], tables.for_parsing("site_pages")
    )
    return details.select("name", "url", F.inline("details"))


def refresh_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the companies from new links to the directory and return the saved result."""
    tables = Tables(spark, data_dir)
    store = open_directory(spark, new_scratch_path(spark, "directory"))
    pages = tables.for_parsing("site_pages")
    existing_entries = tables.or_empty("company_directory")
    jobs.refresh_directory(
        store,
        tables["company_links"],
        pages,
        new_scratch_path(spark, "refresh"),
        existing_entries,
    )
    return store.read()


def rebuild_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the directory from scratch using only the cached pages."""
    store = open_directory(spark, new_scratch_path(spark, "directory"))
    jobs.crawl_directory(
        store,
        Tables(spark, data_dir).for_parsing("site_pages"),
        new_scratch_path(spark, "crawl"),
    )
    return store.read().drop("added")


def export_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the directory as CSV with one column per label, and return it as a flat table with row numbers."""
    return jobs.export_directory(
        Tables(spark, data_dir)["company_directory"],
        new_scratch_path(spark, "directory-csv"),
    )


def reimport_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the directory through CSV, the format used to import manual corrections."""
    path = new_scratch_path(spark, "directory-csv")
    write_directory_csv(Tables(spark, data_dir)["company_directory"], path)
    return read_directory_csv(spark, path)


def reimport_directory_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the directory through JSON Lines, the format that other programs use to read and update it."""
    path = new_scratch_path(spark, "directory-json")
    write_directory_json(Tables(spark, data_dir)["company_directory"], path)
    return jobs.read_valid_json_entries(
        spark, path, new_scratch_path(spark, "quarantined-lines")
    )


def directory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each directory entry against its cached page."""
    tables = Tables(spark, data_dir)
    return directory.audit_directory_isins(
        tables["company_directory"], tables.for_parsing("site_pages")
    )


def directory_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traded securities that are missing from the directory."""
    existing_entries = Tables(spark, data_dir)["company_directory"]
    return directory.find_missing_securities(
        open_history(spark, data_dir).listed(), existing_entries
    )


def pages_to_fetch(
    spark: SparkSession,
    data_dir: str,
    max_age: timedelta | None = None,
    now: datetime = FETCH_TIME,
) -> DataFrame:
    """Write and return the list of missing or stale pages required by the report or a directory refresh."""
    tables = Tables(spark, data_dir)
    watchlist = tables["saved_watchlist"]
    links = tables["company_links"]
    pending_pages = crawling.pages_to_fetch(
        watchlist, links, read_site(tables), now=now, max_age=max_age
    )
    return write_table(pending_pages, new_scratch_path(spark, "pages-to-fetch"))


def page_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the page cache by URL and return the references to each page, to help prioritize refreshes."""
    tables = Tables(spark, data_dir)
    archive = PageArchive(spark, new_scratch_path(spark, "page-archive"))
    archive.append(tables["site_pages"])
    referrers = (
        tables.or_empty(name)
        for name in ("company_links", "search_results", "company_directory")
    )
    return crawling.get_page_references(
        archive.read(),
        archive.dealt_alike(crawling.count_references_by_url(*referrers)),
    )


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each index page is cached; a crawl misses the companies on uncached pages."""
    return crawling.index_coverage(Tables(spark, data_dir).for_parsing("site_pages"))


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cached page's link depth from the index and the number of pages that link to it."""
    return crawling.compute_crawl_depths(
        Tables(spark, data_dir).for_parsing("site_pages")
    )
