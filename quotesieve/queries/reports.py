"""Queries that resolve company pages and report on fundamentals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotesieve.operators import extraction, resolution, sectors
from quotesieve.operators.extraction import ExtractionRules
from quotesieve.operators.fundamentals import (
    build_report,
    format_report,
    limit_watchlist,
)
from quotesieve.plans.daily import run_daily
from quotesieve.plans.reporting import write_watchlist_report
from quotesieve.queries import UPDATE_DAY
from quotesieve.session import new_scratch_path, write_table
from quotesieve.sources.site import read_site
from quotesieve.sources.tables import Tables


def _load_pages_and_rules(tables: Tables) -> tuple[DataFrame, ExtractionRules]:
    return tables.for_parsing("site_pages"), ExtractionRules.from_table(
        tables["page_selectors"]
    )


def daily_run(
    spark: SparkSession, data_dir: str, today: date = UPDATE_DAY
) -> DataFrame:
    """Run the daily pipeline (update the store, save the watchlist, look up companies) and return its report."""
    return run_daily(spark, today, data_dir, new_scratch_path(spark, "daily"))


def fundamentals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the saved watchlist with market caps and five years of financials, then write and return the report."""
    tables = Tables(spark, data_dir)
    return write_table(
        build_report(tables["saved_watchlist"], read_site(tables)),
        new_scratch_path(spark, "report"),
    )


def trial_report(spark: SparkSession, data_dir: str, n_rows: int = 50) -> DataFrame:
    """Build the report for only the first ``n_rows`` rows of the saved watchlist."""
    tables = Tables(spark, data_dir)
    return build_report(
        limit_watchlist(tables["saved_watchlist"], n_rows), read_site(tables)
    )


def latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved watchlist's report as ``latest`` and return it formatted as 54 string columns."""
    tables = Tables(spark, data_dir)
    report = write_watchlist_report(
        tables.path("saved_watchlist"),
        read_site(tables),
        new_scratch_path(spark, "reports"),
    )
    return format_report(report)


def resolve_company_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each watchlist company's URL from the directory or a saved search, and flag whether it is correct."""
    tables = Tables(spark, data_dir)
    return resolution.resolve_urls(tables["saved_watchlist"], read_site(tables))


def resolve_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve company URLs by searching for the ISIN or a symbol prefix."""
    tables = Tables(spark, data_dir)
    return resolution.resolve_by_prefix(tables["saved_watchlist"], read_site(tables))


def resolve_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve company URLs by searching for the symbol and ISIN in four quoting modes."""
    tables = Tables(spark, data_dir)
    return resolution.resolve_by_quoting(tables["saved_watchlist"], read_site(tables))


def company_page_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the market cap and the ratios link from every cached company page."""
    return extraction.extract_company_fields(
        *_load_pages_and_rules(Tables(spark, data_dir))
    )


def statement_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eight five-year financial series for every ratios link."""
    pages, rules = _load_pages_and_rules(Tables(spark, data_dir))
    return extraction.statement_series(
        extraction.extract_company_fields(pages, rules), pages, rules
    )


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how well each extraction rule still matches the statement pages."""
    return extraction.summarize_rule_health(statement_series(spark, data_dir))


def sector_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each directory company's market cap and return metric, adding its sector rank and the sector median."""
    tables = Tables(spark, data_dir)
    companies = sectors.extract_directory_fundamentals(
        tables["company_directory"], *_load_pages_and_rules(tables)
    )
    return sectors.add_sector_rank_and_median(companies)
