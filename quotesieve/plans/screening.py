"""Jobs that screen the price history and maintain the alert history."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.dates import calendar_days, parse_date_key, period_start
from quotesieve.operators.history import PriceHistory
from quotesieve.operators.hits import get_required_months, window_start
from quotesieve.operators.identifiers import (
    require_same_row_count,
    filter_complete_listing_keys,
)
from quotesieve.operators.periods import roll_up_by_month
from quotesieve.operators.replay import replay
from quotesieve.operators.watchlist import DAILY_RULES, WatchlistRules, build_watchlist
from quotesieve.session import checkpoint, write_table
from quotesieve.sources.alert_history import AlertHistory
from quotesieve.sources.quote_store import QuoteStore

log = logging.getLogger(__name__)


def run_watchlist(
    quotes: DataFrame | QuoteStore,
    as_of: date,
    alerts: AlertHistory,
    rules: WatchlistRules = DAILY_RULES,
    earlier: DataFrame | None = None,
) -> date:
    """Screen the stored quotes, save the watchlist to ``alerts``, and return its run date.

    The run date is ``as_of``, or the latest stored date if the quotes end earlier. Previous alerts are looked up in
    ``earlier``, which defaults to the contents of ``alerts``.

    Quotes are scanned once and pre-aggregated before identifier repair and the row count check. For a ``QuoteStore``,
    only the months needed at daily grain are listed and read; the others come from its precomputed monthly totals.
    """
    history = (
        _load_recent_history(quotes, as_of)
        if isinstance(quotes, QuoteStore)
        else PriceHistory(quotes, as_of)
    )
    run_date, screens = history.day, rules.screens
    in_window = F.col("date").between(window_start(screens, run_date), run_date)
    boundary_dates = [run_date, *(screen.window_start(run_date) for screen in screens)]
    if isinstance(quotes, QuoteStore):
        summary_months, detail_months = get_required_months(screens, run_date, run_date)
        detail_totals = roll_up_by_month(
            quotes.read(detail_months).filter(in_window), boundary_dates
        )
        totals = checkpoint(
            detail_totals.unionByName(quotes.month_totals(summary_months))
        )
    else:
        totals = checkpoint(roll_up_by_month(quotes.filter(in_window), boundary_dates))
    repaired = history.crosswalk.repair(totals)
    require_same_row_count(totals, repaired)
    earlier = alerts.read() if earlier is None else earlier
    alerts.save_watchlist(
        build_watchlist(
            filter_complete_listing_keys(repaired), run_date, earlier, rules
        ),
        run_date,
    )
    log.info("saved the watchlist of %s", run_date)
    return run_date


def _load_recent_history(store: QuoteStore, as_of: date) -> PriceHistory:
    """Load the recent months needed for the run date and crosswalk, or the whole store if that crosswalk is empty."""
    dates = {day for _, day in store.days()}
    start_date = period_start(min(as_of, max(dates, default=as_of)), "month", 1)
    history = PriceHistory(
        store.read({period_start(day, "month") for day in dates if day >= start_date}),
        as_of,
    )
    return history if history.crosswalk.max_rows else PriceHistory(store.read(), as_of)


def replay_watchlists(
    quotes: DataFrame,
    start_date: date,
    end_date: date,
    alerts: AlertHistory,
    rules: WatchlistRules = DAILY_RULES,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Rebuild and save the watchlist for every calendar day in the inclusive date range; return the saved rows.

    The range is capped at the latest quote date. Alerts dated ``start_date`` or later are not used as input, so
    partial output from an interrupted run does not affect a rerun.
    """
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    history = PriceHistory(quotes, end_date)
    if run_dates := calendar_days(start_date, history.day):
        earlier = alerts.read() if earlier is None else earlier
        alerts.save(replay(history.listed(), run_dates, earlier, rules), run_dates)
    log.info("replayed %d days", len(run_dates))
    return alerts.read().filter(F.col("run_date").between(start_date, history.day))


def dry_run_replay(
    quotes: DataFrame,
    start_date: date,
    end_date: date,
    alerts: DataFrame,
    rules: WatchlistRules = DAILY_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Return the existing ``alerts`` in the date range and those that :func:`replay_watchlists` would write instead."""
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    history = PriceHistory(quotes, end_date)
    existing_alerts = alerts.filter(F.col("run_date").between(start_date, history.day))
    if run_dates := calendar_days(start_date, history.day):
        return existing_alerts, checkpoint(
            replay(history.listed(), run_dates, alerts, rules)
        )
    return existing_alerts, existing_alerts


def save_watchlists(
    watchlists: DataFrame, alerts: AlertHistory, rejects_path: str
) -> None:
    """Save watchlist rows under the date parsed from ``date_str``; rows without a valid date go to ``rejects_path``."""
    run_date = parse_date_key(F.col("date_str"))
    if n_rejected := write_table(
        watchlists.filter(run_date.isNull()), rejects_path
    ).count():
        log.warning(
            "%d watchlist rows have no valid date_str; see %s", n_rejected, rejects_path
        )
    alerts.save(
        watchlists.withColumn("run_date", run_date).filter(
            F.col("run_date").isNotNull()
        )
    )
