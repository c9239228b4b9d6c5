"""Tests that compare sketch estimates with exact results and evaluate models on held-out data."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotesieve.functions.dates import period_start
from quotesieve.markets import PLACEHOLDER_ISIN
from quotesieve.models.surge_forecast import build_surge_examples
from quotesieve.operators import sketches
from quotesieve.queries import history, models
from tests.support import assert_same_rows, day, read_table, rows, run_sql


def listing(row):
    return row["exchange"], row["symbol"], row["isin"]


def test_value_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table(data_dir, "stored_quotes"):
        if row["close"] is not None and row["volume"] is not None:
            groups[row["exchange"], row["date"].replace(day=1)].append(
                float(row["close"] * row["volume"])
            )
    estimates = rows(history.approx_value_quantiles(spark, data_dir))
    counts = {(row["exchange"], row["period"]): row["n_rows"] for row in estimates}
    assert counts == {key: len(values) for key, values in groups.items()}
    for row in estimates:
        values = sorted(groups[row["exchange"], row["period"]])
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            low = math.floor((quantile - 0.002) * len(values))
            high = math.ceil((quantile + 0.002) * len(values))
            assert (
                values[max(low - 1, 0)]
                <= row[column]
                <= values[min(high, len(values) - 1)]
            )


def test_active_security_estimates_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql(data_dir, "repair_identifiers"):
        for unit in ("month", "quarter", "year"):
            if row["isin"] is not None and (row["volume"] or 0) > 0:
                groups[unit, period_start(row["date"], unit)].append(row["isin"])
    estimates = rows(history.approx_active_securities(spark, data_dir))
    assert {(row["unit"], row["period"]): row["n_rows"] for row in estimates} == {
        key: len(v) for key, v in groups.items()
    }
    for row in estimates:
        assert row["n_securities"] == pytest.approx(
            len(set(groups[row["unit"], row["period"]])), rel=0.05, abs=2
        )


def test_heavy_hitter_isins_are_within_error_bounds(spark, data_dir):
    counts = Counter(
        row["isin"]
        for row in read_table(data_dir, "stored_quotes")
        if row["isin"] is not None
    )
    estimates = dict(history.approx_heavy_isins(spark, data_dir).collect())
    assert PLACEHOLDER_ISIN in estimates
    assert {
        isin for isin, n in counts.items() if n > 0.02 * counts.total()
    } <= estimates.keys()
    for isin, estimate in estimates.items():
        assert counts[isin] >= 0.01 * counts.total()
        assert abs(estimate - counts[isin]) <= 0.005 * counts.total()


def test_sketches_stay_accurate_at_high_cardinality(spark):
    isin = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 48 = 1 THEN 'over' WHEN id % 102 = 2 THEN 'under' END"
    )
    quotes_df = spark.range(300_000, numPartitions=6).select(
        F.coalesce(isin, F.col("id").cast("string")).alias("isin"),
        F.lit(day("08-30")).alias("date"),
        F.lit(1).alias("volume"),
    )
    assert dict(sketches.find_frequent_isins(quotes_df).collect()) == pytest.approx(
        {"third": 100_000, "over": 6_250}, abs=1_500
    )
    assert sketches.estimate_active_securities(
        quotes_df
    ).first().n_securities == pytest.approx(190_811, rel=0.05)


def test_surge_features_have_no_lookahead_bias(spark, odd_dir):
    quotes_df = history.open_history(spark, odd_dir).listed()
    point_in_time_df = build_surge_examples(
        quotes_df.filter("date <= '2024-04-30'")
    ).drop("surged")
    assert_same_rows(
        build_surge_examples(quotes_df).filter("period <= '2024-04-01'").drop("surged"),
        point_in_time_df,
    )


def test_surge_forecast_on_held_out_months(spark, data_dir, sample_dir):
    monthly_values = {
        (*listing(row), row["period"]): row["value"]
        for row in run_sql(data_dir, "monthly_stats")
    }
    labels = {
        key: monthly_values.get((*key[:3], period_start(key[3], "month", back=-1)), 0)
        > max(2 * value, 2_000_000)
        for key, value in monthly_values.items()
        if day("04-01") <= key[3] <= day("06-01")
    }
    predictions = rows(models.predict_value_surge(spark, data_dir))
    assert (
        len(predictions) == len(labels)
        and {(*listing(row), row["period"]): row["surged"] for row in predictions}
        == labels
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    if data_dir == sample_dir:
        pos_scores, neg_scores = (
            np.array([row["score"] for row in predictions if row["surged"] == label])
            for label in (True, False)
        )
        assert (pos_scores[:, None] > neg_scores).mean() >= 0.7


def test_listing_clusters_have_low_within_cluster_variance(spark, data_dir):
    log_values = defaultdict(list)
    for row in run_sql(data_dir, "monthly_stats"):
        if row["value"] > 0:
            log_values[listing(row)].append(math.log(row["value"]))
    assignments = rows(models.cluster_listings(spark, data_dir))
    assert sorted(map(listing, assignments)) == sorted(
        key for key, values in log_values.items() if len(values) >= 3
    )
    points = np.array([(row["level"], row["swing"]) for row in assignments])
    assert points == pytest.approx(
        np.array(
            [
                (np.mean(log_values[listing(row)]), np.ptp(log_values[listing(row)]))
                for row in assignments
            ]
        )
    )

    points, clusters = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [row["cluster"] for row in assignments]
    )
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_search_ranking_on_held_out_terms(spark, data_dir):
    known_pairs = {
        (row["isin"], row["url"]) for row in read_table(data_dir, "company_directory")
    }
    relevance = defaultdict(dict)
    for row in read_table(data_dir, "search_results"):
        match = re.fullmatch(r'"([A-Z]{3}[0-9]{9})" ([^"]+) site:\S+', row["term"])
        if match and match[2] >= "M" and row["url"] is not None:
            relevance[row["term"]][row["url"]] = (match[1], row["url"]) in known_pairs
    predictions = rows(models.rank_search_results(spark, data_dir))
    assert sorted(row["term"] for row in predictions) == sorted(relevance)
    outcomes = [
        (relevance[row["term"]][row["url"]], any(relevance[row["term"]].values()))
        for row in predictions
    ]
    assert (
        np.mean(
            [
                is_correct
                for is_correct, has_relevant_url in outcomes
                if has_relevant_url
            ]
        )
        >= 0.8
    )
