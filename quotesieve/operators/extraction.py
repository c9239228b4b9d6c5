"""Extract financial figures from saved pages using configurable rules.

Pages are the large side of every join here. They are prefiltered to the requested URLs, each is parsed once no
matter how many rows reference it, and only the extracted values are passed downstream.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.addresses import STATEMENT_PAGES, parse_index_position
from quotesieve.functions.markup import Selector, selector
from quotesieve.functions.numbers import parse_figure
from quotesieve.functions.pages import extract_cells, extract_first_text_and_href
from quotesieve.functions.prices import total
from quotesieve.operators.joins import (
    bloom_join,
    fits_bloom_filter,
    bloom_prefiltered_join,
)
from quotesieve.session import checkpoint

SERIES_YEARS = 5
# The series in report order: return on net worth, sales, net profit, and debt to equity.
SERIES_FIELDS = (
    "consolidated_rnw",
    "standalone_rnw",
    "consolidated_sr",
    "consolidated_np",
    "standalone_sr",
    "standalone_np",
    "consolidated_de",
    "standalone_de",
)
RULE_FIELDS = ("market_cap", "ratios_url", *SERIES_FIELDS)


@dataclass(frozen=True)
class ExtractionRules:
    """The CSS selector for each field. Selectors are stored as data so that a site redesign needs no code change."""

    identifiers: Mapping[str, str]

    def __post_init__(self):
        if missing := [
            field for field in RULE_FIELDS if not self.identifiers.get(field)
        ]:
            raise ValueError(f"no extraction rule for {', '.join(missing)}")

    @classmethod
    def from_table(cls, rules: DataFrame) -> "ExtractionRules":
        """Load the ten rules from a DataFrame of ``(field, identifier)`` rows."""
        return cls(
            dict(
                rules.filter(F.col("field").isin(*RULE_FIELDS))
                .select("field", "identifier")
                .collect()
            )
        )

    def selector(self, field: str) -> Selector:
        return selector(self.identifiers[field])

    @property
    def marker(self) -> str:
        """A substring that appears only in company pages."""
        return self.identifiers["market_cap"].replace(".", "")


def filter_fetched_pages(pages: DataFrame) -> DataFrame:
    """Return ``(url, html)`` for the pages that were fetched successfully."""
    return pages.filter(F.col("html").isNotNull()).select("url", "html")


def filter_company_pages(pages: DataFrame, rules: ExtractionRules) -> DataFrame:
    """Return the pages that contain the marker. This cheap substring check avoids parsing all other pages."""
    return filter_fetched_pages(pages).filter(F.col("html").contains(rules.marker))


def with_facts(pages: DataFrame, rules: ExtractionRules) -> DataFrame:
    """Add ``market_cap`` and ``ratios_url`` to company pages."""
    extracted = extract_first_text_and_href(
        rules.selector("market_cap"), rules.selector("ratios_url")
    )
    company_columns = {
        "market_cap": parse_figure(F.col("found.text")),
        "ratios_url": F.col("found.href"),
    }
    return (
        pages.withColumn("found", extracted).withColumns(company_columns).drop("found")
    )


def extract_company_fields(pages: DataFrame, rules: ExtractionRules) -> DataFrame:
    """Return ``(url, market_cap, ratios_url)`` for every company page."""
    return with_facts(filter_company_pages(pages, rules), rules).drop("html")


def build_statement_urls(companies: DataFrame) -> DataFrame:
    """Build four ``(ratios_url, kind, url)`` rows for each distinct ``ratios_url`` in ``companies``."""
    ratios_urls = companies.select("ratios_url").dropna().distinct()
    return ratios_urls.select(
        "ratios_url", F.inline(parse_index_position(F.col("ratios_url")))
    )


def _tag_pages_with_kind(pages: DataFrame, statement_urls: DataFrame) -> DataFrame:
    """Return each page once per ``kind`` requested for its ``url``, with occasional Bloom filter false positives."""
    if not fits_bloom_filter(statement_urls):
        return bloom_prefiltered_join(pages, statement_urls, "url")
    return bloom_join(
        pages.withColumn("kind", F.explode(F.lit(list(STATEMENT_PAGES)))),
        statement_urls,
    )


def parse_statements(
    statement_urls: DataFrame, pages: DataFrame, rules: ExtractionRules
) -> DataFrame:
    """Parse the requested statement pages into ``(ratios_url, field, n_cells, figures)``, skipping missing pages."""
    selectors = {
        kind: {field: rules.selector(field) for field in fields}
        for kind, fields in STATEMENT_PAGES.items()
    }
    figures = F.transform(
        F.lit(list(range(SERIES_YEARS))),
        lambda year: parse_figure(F.get("texts", year)),
    )
    return (
        _tag_pages_with_kind(
            filter_fetched_pages(pages), statement_urls.select("url", "kind")
        )
        .select(
            "url",
            "kind",
            extract_cells(F.col("kind"), selectors, SERIES_YEARS).alias("cells"),
        )
        .join(statement_urls, ["url", "kind"])
        .select("ratios_url", F.inline("cells"))
        .select("ratios_url", "field", "n_cells", figures.alias("figures"))
    )


def missing_page_series() -> Column:
    """Return the all-null series used when a page is missing."""
    return F.array_repeat(F.lit(None).cast("double"), SERIES_YEARS)


def statement_series(
    companies: DataFrame, pages: DataFrame, rules: ExtractionRules
) -> DataFrame:
    """Return eight series per ``ratios_url``, newest year first. ``n_cells`` is null where the page is missing."""
    statement_urls = checkpoint(build_statement_urls(companies))
    fields_by_kind = F.create_map(
        *(
            F.lit(item)
            for kind, names in STATEMENT_PAGES.items()
            for item in (kind, list(names))
        )
    )
    return (
        statement_urls.select(
            "ratios_url", F.explode(fields_by_kind[F.col("kind")]).alias("field"), "url"
        )
        .join(
            parse_statements(statement_urls, pages, rules),
            ["ratios_url", "field"],
            "left",
        )
        .withColumn("figures", F.coalesce("figures", missing_page_series()))
    )


def summarize_rule_health(series: DataFrame) -> DataFrame:
    """Summarize :func:`statement_series` per field: missing pages, pages by matched cell count, and invalid cells."""
    n_cells = F.col("n_cells")
    n_unparseable = F.least(n_cells, F.lit(SERIES_YEARS)) - F.size(
        F.array_compact("figures")
    )
    return series.groupBy("field").agg(
        F.count("*").alias("n_wanted"),
        F.count_if(n_cells.isNull()).alias("n_no_page"),
        F.count_if(n_cells == 0).alias("n_no_match"),
        F.count_if(n_cells.between(1, SERIES_YEARS - 1)).alias("n_short"),
        F.count_if(n_cells == SERIES_YEARS).alias("n_full"),
        F.count_if(n_cells > SERIES_YEARS).alias("n_over"),
        total(F.when(n_cells > 0, n_unparseable)).alias("n_bad_cells"),
    )
