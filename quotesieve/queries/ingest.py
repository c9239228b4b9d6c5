"""Queries that ingest day files and maintain the quote store."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.markets import RETENTION_WEEKS
from quotesieve.operators import calendar, layouts
from quotesieve.operators.calendar import ExchangeDay
from quotesieve.operators.day_files import validate_attempts, get_unreadable_attempts
from quotesieve.operators.inspection import summarize_days
from quotesieve.plans import ingest
from quotesieve.queries import LOAD_DAY, SCREEN_DAY, UPDATE_DAY
from quotesieve.schemas import EXCHANGE_DAYS_SCHEMA, BOOLEAN, LONG, STRING, record
from quotesieve.session import checkpoint, create_literal_df, new_scratch_path
from quotesieve.sources.quote_store import QuoteStore
from quotesieve.sources.tables import Tables


def _create_store(tables: Tables) -> QuoteStore:
    store = QuoteStore(tables.spark, new_scratch_path(tables.spark, "quotes"))
    store.add(tables["stored_quotes"])
    return store


def _summarize_day_actions(
    store: QuoteStore, actions: Mapping[ExchangeDay, str]
) -> DataFrame:
    rows = [(*day, action) for day, action in actions.items()]
    actions_df = create_literal_df(
        store.spark, rows, record(*EXCHANGE_DAYS_SCHEMA, action=STRING)
    )
    summary = (
        summarize_days(store.read())
        .join(actions_df, EXCHANGE_DAYS_SCHEMA.names, "left")
        .fillna({"action": "kept"})
    )
    return summary.select("exchange", "date", "action", "n_rows", "volume", "value")


def read_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text records of each day file's earliest readable download, logging unreadable downloads separately."""
    return ingest.read_day_files(
        Tables(spark, data_dir).for_parsing("day_files"),
        new_scratch_path(spark, "attempts"),
    )


def unreadable_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreadable download attempts, with the failure reason and whether another attempt succeeded."""
    return get_unreadable_attempts(
        validate_attempts(Tables(spark, data_dir).for_parsing("day_files"))
    )


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw records to equities and normalize them into typed quotes."""
    return layouts.normalize(Tables(spark, data_dir)["raw_quotes"])


def validate_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records per file and validation result, and quarantine the invalid ones."""
    return ingest.validate_lines(
        Tables(spark, data_dir)["raw_quotes"], new_scratch_path(spark, "quarantine")
    )


def normalize_legacy_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize records in either exchange's legacy layout to a common typed schema."""
    return layouts.normalize_legacy(Tables(spark, data_dir)["legacy_quotes"])


def merge_quote_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored, new-layout and legacy quotes into one store, using each exchange-day's top-priority ``source``."""
    tables = Tables(spark, data_dir)
    sources = (
        tables[name] for name in ("stored_quotes", "raw_quotes", "legacy_quotes")
    )
    return (
        ingest.merge_layouts(*sources, new_scratch_path(spark, "quotes"))
        .read()
        .drop("year", "month", "day", "ym")
    )


def plan_ingest(
    spark: SparkSession, data_dir: str, today: date = UPDATE_DAY, weeks: int = 8
) -> DataFrame:
    """List the day files to download for an incremental update, a backfill of recent weeks or a full load."""
    tables = Tables(spark, data_dir)
    stored_days = checkpoint(calendar.distinct_exchange_days(tables["stored_quotes"]))
    return calendar.plan_downloads(
        stored_days, tables["exchange_holidays"], today, weeks
    )


def ingest_status(
    spark: SparkSession, data_dir: str, today: date = UPDATE_DAY, weeks: int = 8
) -> DataFrame:
    """Return the ingestion status of each business day in the last ``weeks`` weeks."""
    tables = Tables(spark, data_dir)
    files = tables.for_parsing("day_files")
    start_date = today - timedelta(weeks=weeks)
    return calendar.ingest_status(
        files, tables["stored_quotes"], tables["exchange_holidays"], start_date, today
    )


def update_quote_store(
    spark: SparkSession,
    data_dir: str,
    today: date = UPDATE_DAY,
    weeks: int = RETENTION_WEEKS,
) -> DataFrame:
    """Load the days after the latest stored date, expire those more than ``weeks`` weeks old and return the store."""
    tables = Tables(spark, data_dir)
    store = _create_store(tables)
    files = tables.for_parsing("day_files")
    ingest.update_store(
        store,
        files,
        tables["exchange_holidays"],
        today,
        new_scratch_path(spark, "attempts"),
        weeks,
    )
    return store.read()


def first_quote_load(
    spark: SparkSession, data_dir: str, today: date = LOAD_DAY
) -> DataFrame:
    """Load two years of raw records into a new store and return a summary per day."""
    tables = Tables(spark, data_dir)
    store = QuoteStore(spark, new_scratch_path(spark, "quotes"))
    ingest.run_initial_load(
        store, tables["raw_quotes"], tables["exchange_holidays"], today
    )
    return summarize_days(store.read())


def backfill_quote_days(
    spark: SparkSession, data_dir: str, today: date = LOAD_DAY, weeks: int = 13
) -> DataFrame:
    """Backfill missing days in the last ``weeks`` weeks and summarize each stored day as ``added`` or ``kept``."""
    tables = Tables(spark, data_dir)
    store = _create_store(tables)
    added_days = ingest.backfill_recent_weeks(
        store, tables["raw_quotes"], tables["exchange_holidays"], today, weeks
    )
    return _summarize_day_actions(store, dict.fromkeys(added_days, "added"))


def reload_quote_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each day present in the raw quotes and summarize stored days as ``replaced``, ``added`` or ``kept``."""
    tables = Tables(spark, data_dir)
    store = _create_store(tables)
    existing_days = store.days()
    loaded_days = ingest.reload_days(store, tables["raw_quotes"])
    return _summarize_day_actions(
        store,
        {day: "replaced" if day in existing_days else "added" for day in loaded_days},
    )


def reload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that a reload would add, remove or change on days that are already stored."""
    tables = Tables(spark, data_dir)
    return layouts.diff_quotes(
        tables["stored_quotes"], layouts.normalize(tables["raw_quotes"])
    )


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    today: date = SCREEN_DAY,
    weeks: int = RETENTION_WEEKS,
) -> DataFrame:
    """Expire days more than ``weeks`` weeks old and return each stored day's row count before and after."""
    stored_quotes = Tables(spark, data_dir)["stored_quotes"]
    day_keys = EXCHANGE_DAYS_SCHEMA.names
    counts = {
        (row.exchange, row.date): row["count"]
        for row in stored_quotes.groupBy(*day_keys).count().collect()
    }
    store = QuoteStore(spark, new_scratch_path(spark, "quotes"))
    store.add(stored_quotes, counts)
    expired_days = store.expire(today, weeks)

    rows = [(*key, n_rows, key in expired_days) for key, n_rows in counts.items()]
    counts_before = create_literal_df(
        spark, rows, record(*EXCHANGE_DAYS_SCHEMA, n_before=LONG, expired=BOOLEAN)
    )
    counts_after = store.read().groupBy(*day_keys).agg(F.count("*").alias("n_after"))
    return counts_before.join(counts_after, day_keys, "left").fillna({"n_after": 0})


def prune_and_restore(
    spark: SparkSession,
    data_dir: str,
    today: date = LOAD_DAY,
    weeks: int = RETENTION_WEEKS,
    wider_weeks: int = 104,
) -> DataFrame:
    """Summarize a store's days after each of four runs: load, prune, restore legacy days, prune to ``wider_weeks``."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "quotes")

    def prune(store: QuoteStore, n_weeks: int) -> None:
        store.expire(today, n_weeks)
        # The store doesn't track folder ownership, but deleting is safe: this query created everything under the root.
        for folder in store.expired_folders():
            folder.remove()

    runs = (
        lambda store: store.add(tables["stored_quotes"]),
        lambda store: prune(store, weeks),
        lambda store: store.add(
            layouts.get_legacy_equity_quotes(tables["legacy_quotes"])
        ),
        lambda store: prune(store, wider_weeks),
    )
    snapshots = []
    for run_no, run in enumerate(runs, start=1):
        run(QuoteStore(spark, root))
        summary = summarize_days(QuoteStore(spark, root).read())
        snapshots.append(checkpoint(summary.select(F.lit(run_no).alias("run_no"), "*")))
    return reduce(DataFrame.union, snapshots)
