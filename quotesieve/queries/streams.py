"""Queries that replay an input table through a streaming job over several runs and return the job's output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quotesieve.queries.history import open_history
from quotesieve.schemas import WATCHLIST_SCHEMA
from quotesieve.session import new_scratch_path
from quotesieve.sources.site import read_site
from quotesieve.sources.tables import Tables
from quotesieve.streaming.downloads import (
    ALLOWED_LATENESS,
    RETRY_DEADLINE,
    SESSION_GAP,
    DownloadRetryStream,
    DownloadSessionStream,
)
from quotesieve.streaming.enrichment import AlertReportStream, DirectoryStream
from quotesieve.streaming.quotes import DayFileStream, QuoteUpsertStream
from quotesieve.streaming.screening import (
    AlertStream,
    PeriodTotalStream,
    TrailingHighStream,
)
from quotesieve.streaming.silence import INACTIVITY_DAYS, InactiveListingStream


def stream_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream day files into the quote store and return its contents."""
    job = DayFileStream(spark, new_scratch_path(spark, "day-file-stream"))
    return job.backfill(Tables(spark, data_dir)["day_files"], "fetched_at")


def stream_quote_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all raw records and corrections, and return the latest quote for each listing and date."""
    job = QuoteUpsertStream(spark, new_scratch_path(spark, "upsert-stream"))
    return job.backfill(Tables(spark, data_dir)["raw_quotes"], "landed_at")


def stream_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's monthly and quarterly totals, updated incrementally per micro-batch."""
    history = open_history(spark, data_dir)
    job = PeriodTotalStream(
        spark, new_scratch_path(spark, "total-stream"), history.crosswalk
    )
    return job.backfill(history.stored, "date")


def stream_trailing_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's 52-week high, updated incrementally per micro-batch."""
    history = open_history(spark, data_dir)
    job = TrailingHighStream(
        spark, new_scratch_path(spark, "high-stream"), history.crosswalk
    )
    return job.backfill(history.stored, "date")


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the watchlist for every date in a stream of quotes."""
    history = open_history(spark, data_dir)
    job = AlertStream(spark, new_scratch_path(spark, "alert-stream"), history.crosswalk)
    return job.backfill(history.stored, "date").select(
        "run_date", *WATCHLIST_SCHEMA.names
    )


def stream_alert_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with company fundamentals as it arrives."""
    tables = Tables(spark, data_dir)
    job = AlertReportStream(
        spark, new_scratch_path(spark, "report-stream"), read_site(tables)
    )
    return job.backfill(tables["alert_history"], "run_date")


def stream_directory_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the directory from a stream of crawled pages and return its final state."""
    tables = Tables(spark, data_dir)
    links = tables["company_links"]
    initial_entries = tables["company_directory"]
    job = DirectoryStream(
        spark, new_scratch_path(spark, "directory-stream"), links, initial_entries
    )
    return job.backfill(tables.for_parsing("site_pages"), "fetched_at").drop("attrs")


def stream_silent_listings(
    spark: SparkSession,
    data_dir: str,
    silence_days: int = INACTIVITY_DAYS,
    lateness_days: int = 0,
) -> DataFrame:
    """Emit an event each time a listing stops trading, once its inactivity timeout (``silence_days``) has elapsed."""
    history = open_history(spark, data_dir)
    job_dir = new_scratch_path(spark, "silence-stream")
    job = InactiveListingStream(
        spark, job_dir, history.crosswalk, silence_days, lateness_days
    )
    return job.backfill(history.stored, "date")


def stream_download_outages(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Group each exchange's download attempts into session windows, flagging sessions in which every attempt failed."""
    job = DownloadSessionStream(
        spark, new_scratch_path(spark, "spell-stream"), gap, lateness
    )
    return job.backfill(Tables(spark, data_dir)["day_files"], "fetched_at")


def stream_download_retries(
    spark: SparkSession,
    data_dir: str,
    deadline: timedelta = RETRY_DEADLINE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Join each failed download to its retry and the retry's outcome, leaving it unmatched if the deadline passed."""
    job = DownloadRetryStream(
        spark, new_scratch_path(spark, "retry-stream"), deadline, lateness
    )
    return job.backfill(Tables(spark, data_dir)["day_files"], "fetched_at")
