"""Cluster listings by trading behaviour so that screen thresholds can be set per cluster."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.schemas import LISTING_KEYS
from quotesieve.session import checkpoint

_FEATURES = ("level", "swing")
_MIN_MONTHS = 3


def trading_profiles(monthly_totals: DataFrame) -> DataFrame:
    """Compute the mean (``level``) and range (``swing``) of log monthly value for listings with enough history."""
    log_value = F.log("value")
    return (
        monthly_totals.filter(F.col("value") > 0)
        .groupBy(*LISTING_KEYS)
        .agg(
            F.avg(log_value).alias("level"),
            (F.max(log_value) - F.min(log_value)).alias("swing"),
            F.count("*").alias("n_months"),
        )
        .filter(F.col("n_months") >= _MIN_MONTHS)
        .drop("n_months")
    )


def cluster_listings(
    monthly_totals: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return trading profiles with a k-means ``cluster``, fitted on features standardized to unit variance."""
    profiles = checkpoint(trading_profiles(monthly_totals))
    stats = profiles.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in _FEATURES)
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("cluster", F.lit(0))
    scaled = [
        (F.col(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(_FEATURES, stats, strict=True)
    ]
    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
