"""Column expressions for building and parsing site URLs and the search terms used to look up pages."""

from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sections of the company index, in crawl order.
INDEX_SECTIONS = ("", *ascii_uppercase, "Others")

# The URLs of a company's four statement pages differ only in this path segment. Each page contains two series.
RATIOS_PAGE = "ratiosVI"
STATEMENT_PAGES = {
    RATIOS_PAGE: ("standalone_rnw", "standalone_de"),
    "consolidated-ratiosVI": ("consolidated_rnw", "consolidated_de"),
    "results/yearly": ("standalone_sr", "standalone_np"),
    "results/consolidated-yearly": ("consolidated_sr", "consolidated_np"),
}

# Templates for quoting the symbol and ISIN in a search query, strictest first.
QUOTING_MODES = {
    "both": '"%s" "%s"',
    "symbol": '"%s" %s',
    "isin": '%s "%s"',
    "neither": "%s %s",
}
_MIN_PREFIX_LENGTH = 4


def _index_pattern(index_url: str) -> str:
    return rf"\A\Q{index_url}\E({'|'.join(INDEX_SECTIONS)})(?:\?page=([0-9]{{1,9}}))?\z"


def is_index_page(index_url: str) -> Column:
    """Check whether ``url`` is a company index page. The prefix filter is pushed down to the scan."""
    return F.col("url").startswith(index_url) & F.col("url").rlike(
        _index_pattern(index_url)
    )


def index_position(index_url: str) -> list[Column]:
    """Parse the 0-based ``section_pos`` and 1-based ``page_no`` from an index page's ``url``."""
    section, page = (
        F.regexp_extract("url", _index_pattern(index_url), group) for group in (1, 2)
    )
    return [
        (F.array_position(F.lit(list(INDEX_SECTIONS)), section) - 1)
        .cast("int")
        .alias("section_pos"),
        F.coalesce(page.try_cast("int"), F.lit(1)).alias("page_no"),
    ]


def parse_index_position(ratios_url: Column) -> Column:
    """Build an array of ``(kind, url)`` structs for a company's four statement pages from its ratios URL."""
    pages = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.replace(ratios_url, F.lit(RATIOS_PAGE), F.lit(kind)).alias("url"),
        )
        for kind in STATEMENT_PAGES
    ]
    return F.array(*pages)


def _site_search_query(keywords: Column, index_url: str) -> Column:
    return F.concat(keywords, F.lit(f" site:{index_url}"))


def search_term(index_url: str) -> Column:
    """Build the default search term for a company: its quoted ISIN followed by its symbol."""
    return _site_search_query(F.format_string('"%s" %s', "isin", "symbol"), index_url)


def parse_search_term(index_url: str) -> list[Column]:
    """Parse ``isin`` and ``symbol`` from a ``term`` in ``search_term`` format; other terms yield empty strings."""
    pattern = rf'\A"([A-Z]{{3}}[0-9]{{9}})" ([^"]+) site:\Q{index_url}\E\z'
    return [
        F.regexp_extract("term", pattern, 1).alias("isin"),
        F.regexp_extract("term", pattern, 2).alias("symbol"),
    ]


def quoted_search_terms(index_url: str) -> Column:
    """Build an array with one search term per quoting mode."""
    variants = [
        F.format_string(template, "symbol", "isin")
        for template in QUOTING_MODES.values()
    ]
    return F.array(*(_site_search_query(variant, index_url) for variant in variants))


def prefix_search_terms() -> Column:
    """Build an array of the ISIN followed by progressively shorter prefixes of the symbol."""
    symbol = F.col("symbol")
    lengths = F.when(
        F.length(symbol) >= _MIN_PREFIX_LENGTH,
        F.sequence(F.length(symbol), F.lit(_MIN_PREFIX_LENGTH)),
    )
    prefixes = F.transform(lengths, lambda length: F.left(symbol, length))
    return F.concat(F.array("isin"), F.coalesce(prefixes, F.array()))
