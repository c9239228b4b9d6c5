"""Queries that build, save and audit watchlists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotesieve.operators import alerts, reconciliation, watchlist
from quotesieve.plans import screening
from quotesieve.queries import REPLAY_START, SCREEN_DAY
from quotesieve.queries.history import open_history
from quotesieve.schemas import WATCHLIST_SCHEMA
from quotesieve.session import create_literal_df, new_scratch_path
from quotesieve.sources.alert_history import AlertHistory
from quotesieve.sources.tables import Tables


def _create_alert_history(spark: SparkSession) -> AlertHistory:
    return AlertHistory(spark, new_scratch_path(spark, "alerts"))


def _run_and_read_watchlist(
    spark: SparkSession, data_dir: str, as_of: date, rules: watchlist.WatchlistRules
) -> DataFrame:
    tables = Tables(spark, data_dir)
    alert_history = _create_alert_history(spark)
    run_date = screening.run_watchlist(
        tables["stored_quotes"],
        as_of,
        alert_history,
        rules,
        tables.or_empty("alert_history"),
    )
    return alert_history.watchlist(run_date)


def daily_watchlist(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Build, save and return the day's watchlist of new surges in traded value, with one row per security."""
    return _run_and_read_watchlist(spark, data_dir, as_of, watchlist.DAILY_RULES)


def watchlist_all_screens(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Build the day's watchlist using all five screens."""
    return _run_and_read_watchlist(spark, data_dir, as_of, watchlist.EVERY_SCREEN_RULES)


def watchlist_by_listing(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Build the listing-level watchlist, which uses four screens and applies no exclusions."""
    return _run_and_read_watchlist(spark, data_dir, as_of, watchlist.BY_LISTING_RULES)


def replay_watchlists(
    spark: SparkSession,
    data_dir: str,
    first: date = REPLAY_START,
    last: date = SCREEN_DAY,
) -> DataFrame:
    """Rebuild the watchlists for a date range, with each day taking earlier days' alerts into account."""
    tables = Tables(spark, data_dir)
    past_alerts = tables.or_empty("alert_history")
    replayed = screening.replay_watchlists(
        tables["stored_quotes"],
        first,
        last,
        _create_alert_history(spark),
        earlier=past_alerts,
    )
    return replayed.select("run_date", *WATCHLIST_SCHEMA.names)


def _get_saved_and_replayed_alerts(
    spark: SparkSession, data_dir: str, first: date, last: date
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return screening.dry_run_replay(
        tables["stored_quotes"], first, last, tables.or_empty("alert_history")
    )


def reconcile_alerts(
    spark: SparkSession,
    data_dir: str,
    first: date = REPLAY_START,
    last: date = SCREEN_DAY,
) -> DataFrame:
    """Reconcile the saved watchlists for a date range against a replay, per day and listing."""
    return reconciliation.reconcile_alerts(
        *_get_saved_and_replayed_alerts(spark, data_dir, first, last)
    )


def alert_label_changes(
    spark: SparkSession,
    data_dir: str,
    first: date = REPLAY_START,
    last: date = SCREEN_DAY,
) -> DataFrame:
    """List the labels that replaying the date range would keep, retract or add, as corrections for consumers."""
    return reconciliation.diff_labels(
        *_get_saved_and_replayed_alerts(spark, data_dir, first, last)
    )


def explain_watchlist(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Explain why each of the day's hits is included in or excluded from the watchlist."""
    history = open_history(spark, data_dir, as_of)
    return watchlist.explain_watchlist(
        history.listed(), history.day, Tables(spark, data_dir).or_empty("alert_history")
    )


def prior_alerts(
    spark: SparkSession, data_dir: str, day: date = SCREEN_DAY
) -> DataFrame:
    """Return each listing's earlier alerts in the quarter that contains ``day``."""
    return alerts.prior_alerts(Tables(spark, data_dir).or_empty("alert_history"), day)


def repeat_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past alerts that should have been suppressed as repeats."""
    return alerts.find_repeated_alerts(Tables(spark, data_dir)["alert_history"])


def save_watchlist(
    spark: SparkSession, data_dir: str, empty_rerun: date = date(2024, 8, 28)
) -> DataFrame:
    """Return the alert history after saving the manually edited watchlist, then an empty one for ``empty_rerun``."""
    tables = Tables(spark, data_dir)
    alert_history = _create_alert_history(spark)
    alert_history.save(tables.or_empty("alert_history"))
    screening.save_watchlists(
        tables["saved_watchlist"],
        alert_history,
        new_scratch_path(spark, "rejected-alerts"),
    )
    alert_history.save_watchlist(
        create_literal_df(spark, [], WATCHLIST_SCHEMA), empty_rerun
    )
    return alert_history.read()


def prefer_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the saved watchlist by ISIN, preferring NSE over BSE."""
    return watchlist.prefer_exchange(Tables(spark, data_dir)["saved_watchlist"])


def audit_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate securities in the saved watchlist and the exchange that deduplication keeps for each."""
    return watchlist.audit_exchange_preference(
        Tables(spark, data_dir)["saved_watchlist"]
    )
