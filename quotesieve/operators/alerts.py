"""Alert history lookups and the cooldown rules that suppress duplicate alerts."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotesieve.functions.dates import period_start
from quotesieve.functions.logic import any_of, is_true
from quotesieve.functions.prices import listing_window
from quotesieve.operators.hits import has_any_hit
from quotesieve.operators.identifiers import filter_complete_listing_keys
from quotesieve.operators.screens import ALL_SCREENS, Screen
from quotesieve.schemas import LISTING_KEYS


def has_any_label(labels: Iterable[str]) -> Column:
    """Check whether an alert has any of the labels. Matches substrings because ``filter`` is annotated by hand."""
    return any_of(F.col("filter").contains(label) for label in labels)


def is_in_cooldown(screen: Screen, alert_date: Column, run_date: Column) -> Column:
    """Check whether an earlier blocking alert on ``alert_date`` still suppresses ``screen`` on ``run_date``."""
    return (
        is_true(alert_date >= F.trunc(run_date, screen.quiet_for))
        if screen.quiet_for
        else F.lit(False)
    )


def _earlier_alerts(history: DataFrame, day: date) -> DataFrame:
    """Return the quarter's alerts before ``day``. The day itself is excluded so a rerun never suppresses itself."""
    run_date = F.col("run_date")
    return filter_complete_listing_keys(
        history.filter((run_date >= period_start(day, "quarter")) & (run_date < day))
    )


def prior_alerts(
    history: DataFrame, day: date, screens: Sequence[Screen] = ALL_SCREENS
) -> DataFrame:
    """Summarize the quarter's earlier alert dates per listing and label, flagging any in the current month."""
    return (
        _earlier_alerts(history, day)
        .withColumn("label", F.explode(F.lit([screen.label for screen in screens])))
        .filter(F.col("filter").contains(F.col("label")))
        .groupBy(*LISTING_KEYS, "label")
        .agg(
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            F.count_distinct("run_date").alias("n_runs"),
        )
        .withColumn("is_month", F.col("last_run") >= period_start(day, "month"))
    )


def filter_unreported(
    listings: DataFrame, history: DataFrame, day: date, screen: Screen
) -> DataFrame:
    """Return the rows of listings that are not in cooldown for ``screen`` on ``day``."""
    is_blocking = has_any_label(screen.blocked_by) & is_in_cooldown(
        screen, F.col("run_date"), F.lit(day)
    )
    suppressed_keys = (
        _earlier_alerts(history, day)
        .filter(is_blocking)
        .select(*LISTING_KEYS)
        .distinct()
    )
    return listings.join(suppressed_keys, list(LISTING_KEYS), "left_anti")


def with_last_reported(
    hits: DataFrame, history: DataFrame, cutoff_date: date, screens: Sequence[Screen]
) -> DataFrame:
    """Add ``<screen>_reported``: the date of the latest alert before ``cutoff_date`` that suppresses the screen."""
    screens_by_column = {f"{screen.name}_reported": screen for screen in screens}
    run_date = F.col("run_date")
    latest_alerts = (
        _earlier_alerts(history, cutoff_date)
        .groupBy(*LISTING_KEYS)
        .agg(
            *(
                F.max(F.when(has_any_label(screen.blocked_by), run_date)).alias(name)
                for name, screen in screens_by_column.items()
            )
        )
    )
    return hits.join(latest_alerts, list(LISTING_KEYS), "left").withColumns(
        {
            name: F.when(is_in_cooldown(screen, F.col(name), run_date), F.col(name))
            for name, screen in screens_by_column.items()
        }
    )


def suppress_repeat_hits(
    hits: DataFrame, history: DataFrame, cutoff_date: date, screens: Sequence[Screen]
) -> DataFrame:
    """Clear the screen flags suppressed by alerts before ``cutoff_date``, and drop hits with no flag left."""
    flags = {
        screen.name: F.col(screen.name) & F.col(f"{screen.name}_reported").isNull()
        for screen in screens
    }
    annotated_hits = with_last_reported(hits, history, cutoff_date, screens)
    return (
        annotated_hits.withColumns(flags)
        .filter(has_any_hit(screens))
        .select(*hits.columns)
    )


def find_repeated_alerts(
    history: DataFrame, screens: Sequence[Screen] = ALL_SCREENS
) -> DataFrame:
    """Find the reported labels that an earlier alert should have suppressed, along with that alert's date."""
    run_date = F.col("run_date")
    prior_runs_window = (
        listing_window().orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    )
    flags, repeats = [], []
    for screen in screens:
        reports_col = f"{screen.name}_reports"
        blocks_col = f"{screen.name}_blocks"
        flags.append(F.bool_or(has_any_label([screen.label])).alias(reports_col))
        flags.append(F.bool_or(has_any_label(screen.blocked_by)).alias(blocks_col))
        last_blocking_date = F.max(F.when(F.col(blocks_col), run_date)).over(
            prior_runs_window
        )
        blocked_by = F.when(
            F.col(reports_col) & is_in_cooldown(screen, last_blocking_date, run_date),
            last_blocking_date,
        )
        repeats.append(
            F.struct(F.lit(screen.label).alias("label"), blocked_by.alias("blocked_by"))
        )
    return (
        filter_complete_listing_keys(history)
        .groupBy(*LISTING_KEYS, "run_date")
        .agg(*flags)
        .withColumn("repeats", F.array(*repeats))
        .select(*LISTING_KEYS, "run_date", F.inline("repeats"))
        .filter(F.col("blocked_by").isNotNull())
    )
