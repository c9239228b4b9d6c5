"""Resolution and validation of each watchlist company's page URL on the finance site."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.addresses import (
    QUOTING_MODES,
    prefix_search_terms,
    quoted_search_terms,
    search_term,
)
from quotesieve.functions.logic import is_true
from quotesieve.markets import INDEX_URL
from quotesieve.operators.extraction import ExtractionRules, filter_company_pages
from quotesieve.operators.joins import (
    can_broadcast,
    lookup_join,
    estimate_effective_rows,
    prefilter_by_keys,
)
from quotesieve.session import checkpoint

COMPANY_KEYS = ["isin", "symbol"]
_MAX_SEARCH_RESULTS = 5
# Companies that share a URL are validated across up to this many tasks to mitigate skew.
_NUM_SALT_BUCKETS = 256


@dataclass(frozen=True)
class SiteSnapshot:
    """Cached pages, directory and search results for the finance site, with its extraction rules."""

    pages: DataFrame
    directory: DataFrame
    search_results: DataFrame
    rules: ExtractionRules
    index_url: str = INDEX_URL


def get_distinct_companies(watchlist: DataFrame) -> DataFrame:
    """Return the distinct ``(isin, symbol)`` pairs where neither is null."""
    return watchlist.select(*COMPANY_KEYS).dropna().distinct()


def get_directory_urls(directory: DataFrame) -> DataFrame:
    """Return one ``(isin, url)`` row per ISIN, using the entry whose name sorts last if there are several."""
    return directory.groupBy("isin").agg(F.max_by("url", "name").alias("url"))


def get_top_non_index_results(search_results: DataFrame, index_url: str) -> DataFrame:
    """Return ``(term, url)`` for the best of each term's top results that is longer than a one-letter index URL."""
    is_eligible = (F.col("rank") <= _MAX_SEARCH_RESULTS) & (
        F.length("url") > len(index_url) + 1
    )
    return (
        search_results.filter(is_eligible)
        .groupBy("term")
        .agg(F.min(F.struct("rank", "url"))["url"].alias("url"))
    )


def locate(watchlist: DataFrame, site: SiteSnapshot) -> DataFrame:
    """Return one ``url`` per company and its ``source``: ``directory``, falling back to ``search``, then ``none``."""
    directory_url = F.col("listed")
    search_url = F.col("found")
    source = (
        F.when(directory_url.isNotNull(), "directory")
        .when(search_url.isNotNull(), "search")
        .otherwise("none")
    )
    directory_matches = get_directory_urls(site.directory).withColumnRenamed(
        "url", "listed"
    )
    search_matches = get_top_non_index_results(
        site.search_results, site.index_url
    ).withColumnRenamed("url", "found")
    companies = lookup_join(
        get_distinct_companies(watchlist), directory_matches, ["isin"]
    ).withColumn("term", search_term(site.index_url))
    joined = companies.join(search_matches, "term", "left")
    return joined.select(
        *COMPANY_KEYS,
        F.coalesce(directory_url, search_url).alias("url"),
        source.alias("source")
    )


def validate_candidates(
    candidates: DataFrame,
    site: SiteSnapshot,
    transform_pages: Callable[[DataFrame], DataFrame] = lambda pages: pages,
) -> DataFrame:
    """Add ``valid``: whether ``url`` is a company page that contains the row's ISIN or symbol, ignoring case.

    Any columns that ``transform_pages`` adds to the matching pages are included in the result, which avoids a second
    scan of the page cache.

    If the candidates are small enough, they are broadcast and no pages are shuffled. Otherwise the matching pages are
    shuffled for a sort-merge join. All symbols with a placeholder ISIN resolve to the same page, so the join key is
    salted and each page is replicated once per salt value that references it.
    """
    candidates = checkpoint(candidates)
    pages = transform_pages(
        prefilter_by_keys(
            filter_company_pages(site.pages, site.rules), candidates, "url"
        )
    )
    pages = pages.withColumn("html", F.lower("html"))
    mentions_company = is_true(
        F.col("html").contains(F.lower("isin"))
        | F.col("html").contains(F.lower("symbol"))
    )
    if can_broadcast(candidates, estimate_effective_rows(candidates)):
        candidate_keys = F.broadcast(candidates.select("url", *COMPANY_KEYS).distinct())
        validated = (
            pages.join(candidate_keys, "url")
            .withColumn("valid", mentions_company)
            .drop("html")
        )
        return candidates.join(validated, ["url", *COMPANY_KEYS], "left").fillna(
            {"valid": False}
        )
    salted = candidates.withColumn(
        "salt", F.pmod(F.xxhash64(*COMPANY_KEYS), _NUM_SALT_BUCKETS)
    )
    salts_by_url = salted.groupBy("url").agg(F.collect_set("salt").alias("salts"))
    # Force sort-merge joins: pages compress so well that Spark would underestimate their size and broadcast them.
    replicated_pages = (
        pages.join(salts_by_url.hint("merge"), "url")
        .withColumn("salt", F.explode("salts"))
        .drop("salts")
    )
    return (
        salted.join(replicated_pages.hint("merge"), ["url", "salt"], "left")
        .withColumn("valid", mentions_company)
        .drop("html", "salt")
    )


def resolve_urls(watchlist: DataFrame, site: SiteSnapshot) -> DataFrame:
    """Return each company's ``url``, its ``source`` and whether it is ``valid``. Invalid URLs are not retried."""
    return validate_candidates(locate(watchlist, site), site).select(
        *COMPANY_KEYS, "url", "source", "valid"
    )


def _attempts(companies: DataFrame, terms: Column) -> DataFrame:
    exploded = companies.select(
        *COMPANY_KEYS, F.posexplode(terms).alias("attempt", "term")
    )
    return exploded.withColumn("attempt", F.col("attempt") + 1)


def _get_top_results(site: SiteSnapshot) -> DataFrame:
    return site.search_results.filter(
        (F.col("rank") == 1) & F.col("url").isNotNull()
    ).select("term", "url")


def _join_first_match(companies: DataFrame, matches: DataFrame) -> DataFrame:
    first_matches = matches.groupBy(*COMPANY_KEYS).agg(
        F.min(F.struct("attempt", "term", "url")).alias("first")
    )
    return companies.join(first_matches, COMPANY_KEYS, "left").select(
        *COMPANY_KEYS, "first.*"
    )


def resolve_by_prefix(watchlist: DataFrame, site: SiteSnapshot) -> DataFrame:
    """Search by ISIN, then by progressively shorter symbol prefixes, until the top result is a company page."""
    companies = get_distinct_companies(watchlist)
    urls_by_term = (
        _get_top_results(site)
        .join(
            filter_company_pages(site.pages, site.rules).select("url"),
            "url",
            "left_semi",
        )
        .groupBy("term")
        .agg(F.min("url").alias("url"))
    )
    return _join_first_match(
        companies,
        lookup_join(
            _attempts(companies, prefix_search_terms()), urls_by_term, ["term"], "inner"
        ),
    )


def resolve_by_quoting(watchlist: DataFrame, site: SiteSnapshot) -> DataFrame:
    """Search by symbol and ISIN with progressively looser quoting until the top result is a valid page.

    ``mode`` records the quoting mode that matched.
    """
    companies = get_distinct_companies(watchlist)
    candidates = _attempts(companies, quoted_search_terms(site.index_url)).join(
        _get_top_results(site).distinct(), "term"
    )
    first_matches = _join_first_match(
        companies, validate_candidates(candidates, site).filter("valid")
    )
    return first_matches.select(
        *COMPANY_KEYS,
        F.get(F.lit(list(QUOTING_MODES)), F.col("attempt") - 1).alias("mode"),
        "url"
    )
