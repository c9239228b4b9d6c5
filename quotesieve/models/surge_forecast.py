"""Predict which listings will more than double their traded value next month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotesieve.functions.logic import is_true
from quotesieve.functions.prices import listing_window
from quotesieve.models.logistic import PersistedClassifier
from quotesieve.operators.periods import compute_period_totals
from quotesieve.operators.screens import TWICE_IN_6_MONTHS, Surge
from quotesieve.schemas import LISTING_KEYS
from quotesieve.session import checkpoint

FEATURES = (
    "climb",
    "climb_from_usual",
    "surge_rate",
    "log_rows",
    "last_week_share",
    "last_fortnight_share",
    "best_day_share",
    "idle_days",
)


def _clipped_log1p(amount: Column) -> Column:
    return F.log1p(F.greatest(amount.cast("double"), F.lit(0.0)))


def build_surge_examples(
    quotes: DataFrame, surge: Surge = TWICE_IN_6_MONTHS
) -> DataFrame:
    """Return one row per listing and month, with features and a ``surged`` label for the next calendar month.

    Only the label uses future data. Most of the signal comes from how far the surge threshold is above the
    listing's average value, and from whether trading was already increasing at the end of the month.
    """
    daily_value = F.greatest(
        F.col("close").cast("double") * F.col("volume"), F.lit(0.0)
    )
    days_to_month_end = F.datediff(F.last_day("date"), "date")

    def share_of_month(amount: Column) -> Column:
        return F.coalesce(F.try_divide(amount, F.sum(daily_value)), F.lit(0.0))

    monthly_totals = compute_period_totals(
        quotes,
        "month",
        F.log(F.count("*")).alias("log_rows"),
        share_of_month(F.sum(F.when(days_to_month_end < 7, daily_value))).alias(
            "last_week_share"
        ),
        share_of_month(F.sum(F.when(days_to_month_end < 14, daily_value))).alias(
            "last_fortnight_share"
        ),
        share_of_month(F.max(daily_value)).alias("best_day_share"),
        F.min(days_to_month_end).alias("idle_days"),
    )
    value = F.col("value")
    period_window = listing_window().orderBy("period")
    cumulative_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    log_threshold = _clipped_log1p(
        F.greatest(value * F.lit(surge.ratio), F.lit(surge.floor))
    )
    next_is_adjacent = is_true(
        F.lead("period").over(period_window) == F.add_months("period", 1)
    )
    return (
        monthly_totals.withColumn(
            "was_surge", surge.value_surged(value, F.lag(value).over(period_window))
        )
        .withColumns(
            {
                "climb": log_threshold - _clipped_log1p(value),
                "climb_from_usual": log_threshold
                - F.avg(_clipped_log1p(value)).over(cumulative_window),
                "surge_rate": F.avg(F.col("was_surge").cast("double")).over(
                    cumulative_window
                ),
                "surged": next_is_adjacent
                & surge.value_surged(F.lead(value).over(period_window), value),
            }
        )
        .select(*LISTING_KEYS, "period", "surged", *FEATURES)
    )


def forecast_surges(
    quotes: DataFrame, first_month: date, last_month: date, model_path: str
) -> DataFrame:
    """Train on months before ``first_month``, save the model, and score ``first_month`` through ``last_month``."""
    period = F.col("period")
    examples = checkpoint(build_surge_examples(quotes).filter(period <= last_month))
    scored = PersistedClassifier(model_path, FEATURES).fit_and_score(
        examples.filter(period < first_month),
        "surged",
        examples.filter(period >= first_month),
    )
    return scored.drop(*FEATURES)
