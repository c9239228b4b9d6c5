"""Page cache analysis: the pages still to be fetched and the link graph between cached pages."""

from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.functions.addresses import (
    INDEX_SECTIONS,
    index_position,
    is_index_page,
    parse_index_position,
)
from quotesieve.functions.pages import extract_link_targets
from quotesieve.markets import INDEX_URL
from quotesieve.operators.directory import get_new_links
from quotesieve.operators.extraction import filter_fetched_pages, with_facts
from quotesieve.operators.graphs import compute_shortest_depths
from quotesieve.operators.resolution import SiteSnapshot, locate, validate_candidates
from quotesieve.schemas import STRING, record
from quotesieve.session import checkpoint, create_literal_df

# Reasons to crawl a page, highest priority first.
_CRAWL_REASONS = ("company", "statement", "directory")
_REFERENCE_COUNT_COLUMNS = ("n_link_names", "n_search_terms", "n_entries")


def is_fresh(now: datetime | None = None, max_age: timedelta | None = None) -> Column:
    """Check whether a page has content at most ``max_age`` old at ``now``. Without ``max_age``, pages never expire."""
    has_content = F.col("html").isNotNull()
    if max_age is None:
        return has_content
    return has_content & (F.col("fetched_at") >= (now or datetime.now(UTC)) - max_age)


def filter_uncached(
    crawl_requests: DataFrame, pages: DataFrame, **freshness_kwargs
) -> DataFrame:
    """Return the requests whose ``url`` has no fresh cached page. ``retry`` flags URLs that were attempted before."""
    cache_status = pages.groupBy("url").agg(
        F.bool_or(is_fresh(**freshness_kwargs)).alias("fetched")
    )
    return (
        crawl_requests.filter(F.col("url") != "")
        .join(cache_status, "url", "left")
        .filter(~F.col("fetched").eqNullSafe(True))
        .select(*crawl_requests.columns, F.col("fetched").isNotNull().alias("retry"))
    )


def _crawl_request(url: Column, reason: str) -> Column:
    return F.struct(
        url.alias("url"), F.lit(_CRAWL_REASONS.index(reason)).alias("urgency")
    )


def required_report_pages(watchlist: DataFrame, site: SiteSnapshot) -> DataFrame:
    """List the pages a report on ``watchlist`` needs. Statement pages appear only once the company page is cached."""
    ratios_url = F.when(F.col("valid"), F.col("ratios_url"))
    statement_requests = F.transform(
        parse_index_position(ratios_url),
        lambda page: _crawl_request(page["url"], "statement"),
    )
    companies = validate_candidates(
        locate(watchlist, site), site, partial(with_facts, rules=site.rules)
    )
    return companies.select(
        F.inline(
            F.array_append(statement_requests, _crawl_request(F.col("url"), "company"))
        )
    )


def pages_to_fetch(
    watchlist: DataFrame, links: DataFrame, site: SiteSnapshot, **freshness_kwargs
) -> DataFrame:
    """List the cache misses for a ``watchlist`` report or a directory refresh from ``links``, with a ``reason``."""
    refresh_requests = get_new_links(links, site.directory).select(
        _crawl_request(F.col("url"), "directory").alias("need")
    )
    crawl_requests = required_report_pages(watchlist, site).unionByName(
        refresh_requests.select("need.*")
    )
    reason = F.get(F.lit(list(_CRAWL_REASONS)), F.min("urgency"))
    return filter_uncached(
        crawl_requests.groupBy("url").agg(reason.alias("reason")),
        site.pages,
        **freshness_kwargs
    )


def get_index_seed_urls(spark: SparkSession, index_url: str = INDEX_URL) -> DataFrame:
    """Return the ``url`` of the first page of each index section."""
    return create_literal_df(
        spark, [(index_url + name,) for name in INDEX_SECTIONS], record(url=STRING)
    )


def index_coverage(pages: DataFrame, index_url: str = INDEX_URL) -> DataFrame:
    """Return every known index page with its cache ``status``: ``saved``, ``failed`` or ``missing``.

    A page is known if it is the first of its section, is in the cache, or is linked from a saved index page.
    """
    index_pages = pages.filter(is_index_page(index_url))
    seed_urls = get_index_seed_urls(pages.sparkSession, index_url)
    linked_urls = (
        _links(index_pages)
        .select(F.col("target").alias("url"))
        .filter(is_index_page(index_url))
    )
    cached_urls = index_pages.select("url", F.col("html").isNotNull().alias("fetched"))
    status = (
        F.when(F.max("fetched"), "saved")
        .when(~F.max("fetched"), "failed")
        .otherwise("missing")
    )
    return (
        cached_urls.unionByName(
            seed_urls.unionByName(linked_urls), allowMissingColumns=True
        )
        .groupBy("url")
        .agg(status.alias("status"))
        .select("url", *index_position(index_url), "status")
    )


def _links(pages: DataFrame) -> DataFrame:
    """Extract each page's distinct outbound ``(source, target)`` links, excluding self-links."""
    targets = filter_fetched_pages(pages).select(
        F.col("url").alias("source"), extract_link_targets().alias("targets")
    )
    return targets.select("source", F.explode("targets").alias("target")).filter(
        "source != target"
    )


def compute_crawl_depths(pages: DataFrame, index_url: str = INDEX_URL) -> DataFrame:
    """Compute each saved page's shortest link distance from an index page (null if unreachable) and its in-degree."""
    urls = pages.select("url")
    links = checkpoint(_links(pages).join(urls.toDF("target"), "target", "left_semi"))
    depths = compute_shortest_depths(
        urls.filter(is_index_page(index_url)).toDF("node"), links
    )
    in_degrees = links.groupBy(F.col("target").alias("url")).agg(
        F.count("*").alias("n_inbound")
    )
    return (
        urls.join(depths.toDF("url", "depth"), "url", "left")
        .join(in_degrees, "url", "left")
        .fillna({"n_inbound": 0})
    )


def count_references_by_url(
    links: DataFrame, searches: DataFrame, directory: DataFrame
) -> DataFrame:
    """Count the link names, search terms and directory entries per URL, with the ``isin`` of the last entry by name."""
    sources = (
        links.select("url", "name"),
        searches.selectExpr("url", "term AS name"),
        directory.drop("attrs"),
    )
    tagged_sources = (
        source.withColumn("kind", F.lit(name))
        for source, name in zip(sources, _REFERENCE_COUNT_COLUMNS, strict=True)
    )
    references = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_sources
    )
    kind = F.col("kind")
    isin = F.max_by("isin", F.when(kind == "n_entries", F.col("name"))).alias("isin")
    return (
        references.distinct()
        .groupBy("url")
        .agg(
            isin,
            *(F.count_if(kind == name).alias(name) for name in _REFERENCE_COUNT_COLUMNS)
        )
    )


def get_page_references(pages: DataFrame, reference_counts: DataFrame) -> DataFrame:
    """Return each page's size, its counts from :func:`count_references_by_url`, and whether it contains its ISIN.

    ``shows_isin`` is null if the HTML or the ISIN is missing. Computing it carries the HTML through the join, so
    pass pages bucketed by URL to avoid shuffling them.
    """
    n_bytes = F.octet_length("html").cast("long")
    shows_isin = F.col("html").contains(F.col("isin"))
    joined = pages.join(reference_counts.hint("shuffle_hash"), "url", "left").fillna(
        0, _REFERENCE_COUNT_COLUMNS
    )
    return joined.select(
        "url",
        n_bytes.alias("n_bytes"),
        *_REFERENCE_COUNT_COLUMNS,
        shows_isin.alias("shows_isin")
    )
