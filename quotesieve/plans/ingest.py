"""Jobs that load, update and correct the price store."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.dates import months_before
from quotesieve.markets import EXCHANGES, FIRST_LOAD_MONTHS, RETENTION_WEEKS, Exchange
from quotesieve.operators.calendar import (
    ExchangeDay,
    business_days,
    collect_days,
    filter_files_by_date,
    missing_days,
    fixed_start_dates,
    incremental_start_dates,
)
from quotesieve.operators.day_files import validate_attempts, parse_day_files
from quotesieve.operators.layouts import (
    count_verdicts,
    get_legacy_equity_quotes,
    merge_sources,
    normalize,
    add_verdict,
)
from quotesieve.schemas import QUOTES_SCHEMA, STRING, record
from quotesieve.session import write_table
from quotesieve.sources.quote_store import QuoteStore

log = logging.getLogger(__name__)


def read_day_files(
    files: DataFrame, report_path: str, exchanges: Sequence[Exchange] = EXCHANGES
) -> DataFrame:
    """Parse downloaded files into text records. Every attempt is written to ``report_path``, with its ``fault`` if any."""
    validated_attempts = write_table(validate_attempts(files, exchanges), report_path)
    if n_unreadable := validated_attempts.filter(F.col("fault").isNotNull()).count():
        log.warning(
            "%d download attempts are unreadable; see %s", n_unreadable, report_path
        )
    return parse_day_files(files, validated_attempts, exchanges)


def get_days_to_update(
    store: QuoteStore,
    holidays: DataFrame,
    today: date,
    exchanges: Sequence[Exchange] = EXCHANGES,
) -> DataFrame:
    """Return ``(exchange, date)`` for the business days after each exchange's latest stored date, through ``today``."""
    return business_days(
        incremental_start_dates(store.days_table(), today, exchanges), today, holidays
    )


def update_store(
    store: QuoteStore,
    files: DataFrame,
    holidays: DataFrame,
    today: date,
    report_path: str,
    retention_weeks: int = RETENTION_WEEKS,
    exchanges: Sequence[Exchange] = EXCHANGES,
) -> set[ExchangeDay]:
    """Incrementally load each exchange's new business days, expire days past retention, and return the days added."""
    pending_days = collect_days(get_days_to_update(store, holidays, today, exchanges))
    added_days = set()
    if pending_days:
        files_in_range = filter_files_by_date(
            files, min(day for _, day in pending_days), today
        )
        added_days = store.add(
            normalize(
                read_day_files(files_in_range, report_path, exchanges), exchanges
            ),
            pending_days,
        )
    expired_days = store.expire(today, retention_weeks)
    log.info(
        "added %d of %d due exchange-days; %d expired",
        len(added_days),
        len(pending_days),
        len(expired_days),
    )
    return added_days


def load_range(
    store: QuoteStore,
    lines: DataFrame,
    holidays: DataFrame,
    start_date: date,
    end_date: date,
    exchanges: Sequence[Exchange] = EXCHANGES,
) -> set[ExchangeDay]:
    """Backfill the missing business days in the inclusive date range from day-file lines; return the days added."""
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    pending_days = collect_days(
        missing_days(
            fixed_start_dates(store.spark, start_date, exchanges),
            end_date,
            holidays,
            store.days_table(),
        )
    )
    added_days = store.add(
        normalize(filter_files_by_date(lines, start_date, end_date), exchanges),
        pending_days,
    )
    log.info("added %d of %d missing exchange-days", len(added_days), len(pending_days))
    return added_days


def backfill_recent_weeks(
    store: QuoteStore,
    lines: DataFrame,
    holidays: DataFrame,
    today: date,
    weeks: int,
    exchanges: Sequence[Exchange] = EXCHANGES,
) -> set[ExchangeDay]:
    """Backfill gaps in the last ``weeks`` weeks, which incremental updates never revisit."""
    return load_range(
        store, lines, holidays, today - timedelta(weeks=weeks), today, exchanges
    )


def run_initial_load(
    store: QuoteStore,
    lines: DataFrame,
    holidays: DataFrame,
    today: date,
    exchanges: Sequence[Exchange] = EXCHANGES,
) -> set[ExchangeDay]:
    """Load the past two years into a new store."""
    return load_range(
        store,
        lines,
        holidays,
        months_before(today, FIRST_LOAD_MONTHS),
        today,
        exchanges,
    )


def reload_days(
    store: QuoteStore, lines: DataFrame, exchanges: Sequence[Exchange] = EXCHANGES
) -> set[ExchangeDay]:
    """Overwrite each exchange-day present in the corrected lines, ignoring the trading calendar; return those days."""
    reloaded_days = store.replace(normalize(lines, exchanges))
    log.info("reloaded %d exchange-days", len(reloaded_days))
    return reloaded_days


def validate_lines(
    lines: DataFrame, quarantine_path: str, exchanges: Sequence[Exchange] = EXCHANGES
) -> DataFrame:
    """Write invalid lines with their ``verdict`` to ``quarantine_path``, and return the counts per file and verdict."""
    validated_lines = add_verdict(lines, exchanges)
    write_table(
        validated_lines.filter(~F.col("verdict").isin("ok", "not_equity")),
        quarantine_path,
    )
    return count_verdicts(validated_lines)


def merge_layouts(
    stored_quotes: DataFrame, lines: DataFrame, legacy_lines: DataFrame, root: str
) -> QuoteStore:
    """Merge stored quotes, new-layout lines and legacy lines, in that order of precedence, into a store at ``root``."""
    sources = {
        "stored": stored_quotes,
        "new": normalize(lines),
        "legacy": get_legacy_equity_quotes(legacy_lines),
    }
    store = QuoteStore(
        stored_quotes.sparkSession, root, record(*QUOTES_SCHEMA, source=STRING)
    )
    store.add(*merge_sources(sources))
    return store
