"""The daily job: update the price store, screen it, and report on the watchlist."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotesieve.operators.calendar import download_url
from quotesieve.operators.extraction import ExtractionRules
from quotesieve.operators.fundamentals import build_report
from quotesieve.plans.fetching import Crawl, download_day_files, fresh_report
from quotesieve.plans.ingest import get_days_to_update, update_store
from quotesieve.plans.screening import run_watchlist
from quotesieve.settings import DEFAULT_SETTINGS, Settings
from quotesieve.sources.reports import write_report
from quotesieve.sources.tables import Tables
from quotesieve.sources.workspace import Workspace


def run_daily(
    spark: SparkSession,
    today: date,
    input_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    online: bool = False,
) -> DataFrame:
    """Run ingestion, screening and reporting, each on the previous step's output, and return the saved report.

    With ``online``, missing day files are downloaded first, and the report's pages are refetched.
    Every step skips or overwrites its own previous output. To recover from a failure at any point, rerun the job.
    """
    tables = Tables(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    store = workspace.quotes
    holidays = tables.or_empty("exchange_holidays")
    exchanges = settings.exchanges
    # Load the rules first, so that a missing rule fails the job before anything is written.
    rules = ExtractionRules.from_table(tables["page_selectors"])
    workspace.take_over(tables)

    downloads = workspace.downloads(tables)
    attempts_path = workspace.path(f"attempts/{today:%Y%m%d}")
    if online:
        pending_days = get_days_to_update(store, holidays, today, exchanges).withColumn(
            "url", download_url(exchanges)
        )
        download_day_files(
            pending_days,
            downloads,
            settings.answer_source(tables, "file_answers"),
            exchanges,
        )
    update_store(
        store,
        downloads.day_files(),
        holidays,
        today,
        attempts_path,
        settings.retention_weeks,
        exchanges,
    )

    run_date = run_watchlist(store, today, workspace.alerts, settings.watchlist)
    watchlist = workspace.alerts.watchlist(run_date)
    site = workspace.site(tables, settings.index_url, rules)

    if online:
        crawl = Crawl(
            workspace.pages(tables), settings.answer_source(tables, "site_answers")
        )
        report = fresh_report(crawl, watchlist, site)
    else:
        report = build_report(watchlist, site)
    return write_report(
        report, workspace.root, f"{run_date:%Y%m%d}", settings.no_match_text
    )
