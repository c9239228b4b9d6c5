"""Comparison of company fundamentals with sector peers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.addresses import RATIOS_PAGE
from quotesieve.functions.attributes import get_attribute
from quotesieve.operators.directory import prefilter_pages_by_url
from quotesieve.operators.extraction import (
    ExtractionRules,
    extract_company_fields,
    parse_statements,
    build_statement_urls,
)
from quotesieve.operators.joins import lookup_join
from quotesieve.operators.ordering import add_global_row_number
from quotesieve.session import checkpoint


def extract_directory_fundamentals(
    directory: DataFrame, pages: DataFrame, rules: ExtractionRules
) -> DataFrame:
    """Extract sector, market cap and latest standalone return on net worth for directory entries with a market cap."""
    company_fields = checkpoint(
        extract_company_fields(prefilter_pages_by_url(pages, directory), rules).filter(
            F.col("market_cap").isNotNull()
        )
    )
    latest_rnw = (
        parse_statements(
            build_statement_urls(company_fields).filter(F.col("kind") == RATIOS_PAGE),
            pages,
            rules,
        )
        .filter(F.col("field") == "standalone_rnw")
        .select("ratios_url", F.get("figures", 0).alias("rnw"))
    )
    sector = F.coalesce(get_attribute("attrs", "sector"), F.lit("unknown"))
    companies = directory.join(
        company_fields.join(latest_rnw, "ratios_url", "left"), "url"
    )
    return companies.select("name", "isin", sector.alias("sector"), "market_cap", "rnw")


def add_sector_rank_and_median(companies: DataFrame) -> DataFrame:
    """Add ``cap_rank`` (rank within the sector by descending market cap) and the exact ``sector_median_rnw``.

    Sectors can be heavily skewed, which rules out a per-sector window or median aggregate. Instead, both metrics
    go through one global sort, and the rank and median are derived from the row numbers.
    """
    companies = checkpoint(companies)
    metrics = companies.select(
        "sector", "name", (-F.col("market_cap")).alias("minus_cap"), "rnw"
    )
    unpivoted = metrics.unpivot(
        ["sector", "name"], ["minus_cap", "rnw"], "figure", "amount"
    ).dropna(subset="amount")
    tie_groups = (
        add_global_row_number(unpivoted, "figure", "sector", "amount", "name")
        .groupBy("figure", "sector", "amount")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
    )
    sector_bounds = tie_groups.groupBy("figure", "sector").agg(
        F.min("first").alias("start"), F.max("last").alias("end")
    )
    with_bounds = lookup_join(tie_groups, sector_bounds, ["figure", "sector"])

    ranks = with_bounds.filter(F.col("figure") == "minus_cap").select(
        "sector",
        (-F.col("amount")).alias("market_cap"),
        (F.col("first") - F.col("start") + 1).alias("cap_rank"),
    )
    midpoint = (F.col("start") + F.col("end")) / 2
    overlaps_midpoint = (F.col("first") <= F.ceil(midpoint)) & (
        F.col("last") >= F.floor(midpoint)
    )
    medians = (
        with_bounds.filter((F.col("figure") == "rnw") & overlaps_midpoint)
        .groupBy("sector")
        .agg((F.min("amount") / 2 + F.max("amount") / 2).alias("sector_median_rnw"))
    )
    ranked = companies.join(ranks, ["sector", "market_cap"])
    return lookup_join(ranked, medians, ["sector"]).select(
        *companies.columns, "cap_rank", "sector_median_rnw"
    )
