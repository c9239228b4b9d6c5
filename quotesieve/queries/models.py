"""Queries that train and apply models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.models import listing_clusters
from quotesieve.models.search_ranking import select_best_results
from quotesieve.models.surge_forecast import forecast_surges
from quotesieve.operators.periods import compute_period_totals
from quotesieve.queries import SCREEN_DAY
from quotesieve.queries.history import open_history
from quotesieve.session import new_scratch_path
from quotesieve.sources.tables import Tables


def predict_value_surge(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 4, 1),
    last_month: date = date(2024, 6, 1),
    as_of: date = SCREEN_DAY,
) -> DataFrame:
    """Predict the probability of a next-month surge for held-out months, alongside the actual outcome."""
    quotes = open_history(spark, data_dir, as_of).listed()
    return forecast_surges(
        quotes, first_month, last_month, new_scratch_path(spark, "surge-model")
    )


def cluster_listings(
    spark: SparkSession, data_dir: str, as_of: date = SCREEN_DAY
) -> DataFrame:
    """Group listings into five clusters by the magnitude and volatility of their monthly traded value."""
    return listing_clusters.cluster_listings(
        compute_period_totals(open_history(spark, data_dir, as_of).listed(), "month")
    )


def rank_search_results(
    spark: SparkSession, data_dir: str, learn_before: str = "M"
) -> DataFrame:
    """Return each company search's top result, using a model trained on symbols that sort before ``learn_before``."""
    tables = Tables(spark, data_dir)
    train_filter = F.col("symbol") < learn_before
    model_path = new_scratch_path(spark, "search-model")
    return select_best_results(
        tables["search_results"], tables["company_directory"], train_filter, model_path
    )
