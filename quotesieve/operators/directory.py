"""Build, extend and audit the company directory, which maps ISINs to page URLs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.addresses import index_position, is_index_page
from quotesieve.functions.attributes import (
    labels_except,
    normalize_attributes_except,
    get_attribute,
)
from quotesieve.functions.logic import is_true
from quotesieve.functions.pages import company_links, extract_company_details
from quotesieve.functions.prices import total, traded_value
from quotesieve.markets import INDEX_URL
from quotesieve.operators.extraction import filter_fetched_pages
from quotesieve.operators.joins import lookup_join, prefilter_by_keys
from quotesieve.schemas import DIRECTORY_SCHEMA, BOOLEAN, LISTING_KEYS, record

# The directory schema plus a flag for newly added rows.
EXTENDED_DIRECTORY_SCHEMA = record(*DIRECTORY_SCHEMA, added=BOOLEAN)
COMMON_LABELS = ("bse", "nse", "series", "sector")
_ISIN_LABEL = "ISIN"


def extract_index_links(pages: DataFrame, index_url: str = INDEX_URL) -> DataFrame:
    """Extract the first link for each company name from the saved index pages, along with its position."""
    return (
        filter_fetched_pages(pages)
        .filter(is_index_page(index_url))
        .select(*index_position(index_url), company_links().alias("links"))
        .select(
            "section_pos", "page_no", F.posexplode("links").alias("link_pos", "link")
        )
        .groupBy("link.name")
        .agg(
            F.min(F.struct("section_pos", "page_no", "link_pos", "link.url")).alias(
                "first"
            )
        )
        .select(
            "name", "first.url", "first.section_pos", "first.page_no", "first.link_pos"
        )
    )


def get_new_links(links: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the links whose name is not in the directory."""
    return links.join(directory.select("name"), "name", "left_anti")


def prefilter_pages_by_url(pages: DataFrame, target_urls: DataFrame) -> DataFrame:
    """Prefilter fetched pages by ``target_urls.url``. Handles any number of URLs, with occasional false positives."""
    return prefilter_by_keys(filter_fetched_pages(pages), target_urls, "url")


def _extract_details_by_url(pages: DataFrame, target_urls: DataFrame) -> DataFrame:
    return prefilter_pages_by_url(pages, target_urls).select(
        "url", extract_company_details().alias("details")
    )


def extract_link_details(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(name, url, details)`` for each distinct link whose page is saved."""
    distinct_links = links.select("name", "url").distinct()
    return lookup_join(
        distinct_links, _extract_details_by_url(pages, links), ["url"], "inner"
    ).select("name", "url", "details")


def deduplicate_by_name(entries: DataFrame) -> DataFrame:
    """Deduplicate directory rows by name, keeping the row whose URL sorts first."""
    return (
        entries.groupBy("name")
        .agg(F.min(F.struct("url", "isin", "attrs")).alias("entry"))
        .select("name", "entry.*")
    )


def build_directory_entries(details: DataFrame) -> DataFrame:
    """Build one directory row for each name that links to a page with an ISIN."""
    isin = get_attribute("details", _ISIN_LABEL)
    attrs = normalize_attributes_except("details", _ISIN_LABEL)
    return deduplicate_by_name(
        details.withColumns({"isin": isin, "attrs": attrs}).filter("isin IS NOT NULL")
    )


def extend(directory: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Append entries for new names to the directory, flagging them with ``added``."""
    existing_entries = directory.select(
        *DIRECTORY_SCHEMA.names, F.lit(False).alias("added")
    )
    return existing_entries.unionByName(new_entries.withColumn("added", F.lit(True)))


def flatten(directory: DataFrame, labels: Sequence[str] = COMMON_LABELS) -> DataFrame:
    """Flatten ``attrs`` into one column per given label, and list the remaining labels in ``other_labels``."""
    columns = {label: get_attribute("attrs", label) for label in labels}
    return directory.withColumns(
        {**columns, "other_labels": labels_except(F.col("attrs"), labels)}
    ).drop("attrs")


def audit_directory_isins(directory: DataFrame, pages: DataFrame) -> DataFrame:
    """Compare each entry's ISIN with the one on its page. ``shadowed`` flags entries that no ISIN lookup returns."""
    page_isin = F.col("page_isin")
    status = (
        F.when(F.col("details").isNull(), "no_page")
        .when(~is_true(page_isin != ""), "no_isin_on_page")
        .when(page_isin == F.col("isin"), "ok")
        .otherwise("differs")
    )
    resolved_names = directory.groupBy("isin").agg(F.max("name").alias("reached"))
    is_shadowed = is_true(F.col("name") < F.col("reached"))
    return (
        lookup_join(
            lookup_join(directory, resolved_names, ["isin"]),
            _extract_details_by_url(pages, directory),
            ["url"],
        )
        .withColumn("page_isin", get_attribute("details", _ISIN_LABEL))
        .select(
            "name",
            "isin",
            page_isin,
            status.alias("status"),
            is_shadowed.alias("shadowed"),
        )
    )


def find_missing_securities(quotes: DataFrame, directory: DataFrame) -> DataFrame:
    """Find the traded ISINs missing from the directory, with their latest listing and total traded value."""
    return (
        quotes.groupBy(*LISTING_KEYS)
        .agg(F.max("date").alias("last_date"), total(traded_value()).alias("value"))
        .groupBy("isin")
        .agg(
            F.max(F.struct("last_date", "exchange", "symbol")).alias("latest"),
            F.sum("value").alias("value"),
        )
        .join(directory.select("isin").distinct(), "isin", "left_anti")
        .select("isin", "latest.exchange", "latest.symbol", "latest.last_date", "value")
    )
