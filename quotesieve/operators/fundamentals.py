"""The fundamentals report: a watchlist enriched with each company's market cap and five years of financials."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quotesieve.functions.numbers import format_figure
from quotesieve.operators.extraction import (
    SERIES_FIELDS,
    SERIES_YEARS,
    missing_page_series,
    parse_statements,
    build_statement_urls,
    with_facts,
)
from quotesieve.operators.joins import lookup_join
from quotesieve.operators.resolution import (
    COMPANY_KEYS,
    SiteSnapshot,
    locate,
    validate_candidates,
)
from quotesieve.schemas import DOUBLE, STRING, WATCHLIST_SCHEMA, record
from quotesieve.session import checkpoint

REPORT_SCHEMA = record(
    **dict.fromkeys(
        ("symbol", "isin", "exchange", "filter", "date_str", "url", "status"), STRING
    ),
    market_cap=DOUBLE,
    **dict.fromkeys(SERIES_FIELDS, ArrayType(DOUBLE)),
)
# The company-level report columns, which are the same for all of a company's watchlist rows.
FUNDAMENTALS_SCHEMA = record(
    *(
        field
        for field in REPORT_SCHEMA
        if field.name in COMPANY_KEYS or field.name not in WATCHLIST_SCHEMA.names
    )
)
# The placeholder that consumers of the formatted report expect for unmatched companies.
NO_MATCH_TEXT = "No Match in Money Control"


def match_companies(watchlist: DataFrame, site: SiteSnapshot) -> DataFrame:
    """Resolve each company to a ``url`` and ``status``, plus ``market_cap`` and ``ratios_url`` if ``matched``."""
    status = (
        F.when(F.col("url").isNull(), "no_url")
        .when(~F.col("valid"), "invalid_page")
        .when(F.col("market_cap").isNull(), "no_market_cap")
        .otherwise("matched")
    )
    is_matched = F.col("status") == "matched"
    return checkpoint(
        validate_candidates(
            locate(watchlist, site), site, partial(with_facts, rules=site.rules)
        )
        .withColumn("status", status)
        .select(
            *COMPANY_KEYS,
            "url",
            "status",
            *(
                F.when(is_matched, F.col(c)).alias(c)
                for c in ("market_cap", "ratios_url")
            ),
        )
    )


def add_statement_series(companies: DataFrame, site: SiteSnapshot) -> DataFrame:
    """Replace the ``ratios_url`` of matched companies with the eight series from their statement pages."""
    series = (
        parse_statements(build_statement_urls(companies), site.pages, site.rules)
        .groupBy("ratios_url")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("field", "figures"))).alias(
                "series"
            )
        )
    )
    default_series = F.when(F.col("status") == "matched", missing_page_series())
    series_columns = {
        name: F.coalesce(f"series.{name}", default_series) for name in SERIES_FIELDS
    }
    return (
        lookup_join(companies, series, ["ratios_url"])
        .withColumns(series_columns)
        .drop("ratios_url", "series")
    )


def get_company_fundamentals(watchlist: DataFrame, site: SiteSnapshot) -> DataFrame:
    """Return the companies with their series. Scans the cache twice, as statement URLs come from company pages."""
    return add_statement_series(match_companies(watchlist, site), site)


def join_fundamentals(watchlist: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Left join the watchlist to company fundamentals. Columns outside ``REPORT_SCHEMA`` are kept and come first."""
    report = watchlist.join(fundamentals, COMPANY_KEYS, "left").fillna(
        {"status": "no_url"}
    )
    return report.select(
        *(name for name in report.columns if name not in REPORT_SCHEMA.names),
        *REPORT_SCHEMA.names,
    )


def build_report(watchlist: DataFrame, site: SiteSnapshot) -> DataFrame:
    """Build the report for a watchlist from saved pages. Malformed pages never fail the job or drop a row."""
    return join_fundamentals(watchlist, get_company_fundamentals(watchlist, site))


def limit_watchlist(watchlist: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows in a deterministic order, for a trial run before the full report."""
    return watchlist.orderBy(*map(F.asc_nulls_last, WATCHLIST_SCHEMA.names)).limit(
        n_rows
    )


def format_report(report: DataFrame, no_match_text: str = NO_MATCH_TEXT) -> DataFrame:
    """Format the report as 54 non-null string columns. Each series expands to five columns plus a blank separator."""
    column_exprs = {
        name: name for name in ("symbol", "isin", "exchange", "filter", "market_cap")
    }
    for index, name in enumerate(SERIES_FIELDS):
        column_exprs |= {
            f"{name}{SERIES_YEARS - year}": f"get({name}, {year})"
            for year in range(SERIES_YEARS)
        }
        column_exprs[f"blank_{index}"] = "NULL"
    column_exprs["date_str"] = "date_str"

    formatted_columns = {
        name: F.transform(name, format_figure) for name in SERIES_FIELDS
    }
    formatted_columns["market_cap"] = format_figure(F.col("market_cap"))
    formatted_columns["filler"] = F.when(F.col("status") == "matched", "").otherwise(
        no_match_text
    )
    select_exprs = [
        f"coalesce({expr}, filler) AS {name}" for name, expr in column_exprs.items()
    ]
    return report.withColumns(formatted_columns).selectExpr(*select_exprs)


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report for display. A unique ID as the last sort key avoids partition skew from duplicate rows."""
    report_with_id = report.withColumn("serial", F.monotonically_increasing_id())
    return report_with_id.orderBy(
        F.col("status") != "matched", *WATCHLIST_SCHEMA.names, "serial"
    ).drop("serial")
