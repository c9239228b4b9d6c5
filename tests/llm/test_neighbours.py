"""Tests that vantage-point tree search matches a full scan at factor 1 and prunes more at higher factors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotesieve.llm.neighbours import Effort, build_index, nearest_neighbours, recall
from quotesieve.llm.vantage_tree import VantageTree
from tests.llm import brute_force
from tests.support import collect_values


def make_vectors_df(spark, input_rows):
    vectors_df = spark.createDataFrame(
        input_rows, "vec_id long, embedding array<double>"
    )
    return vectors_df.withColumns(
        {
            name: F.lit("other")
            for name in ("region", "block", "score", "rank", "n_dims")
        }
    )


def collect_neighbours(result_df):
    return sorted(collect_values(result_df, "query_id", "rank", "vec_id", "score"))


def test_search_is_exact_at_factor_one_and_prunes_more_at_higher_factor():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20_000, 4)) * rng.uniform(0.2, 1, (20_000, 1))
    ids = np.arange(len(vectors))
    tree = VantageTree.build(ids, vectors)
    exact, approximate = (
        tree.search(ids[:50], vectors[:50], 5, factor) for factor in (1, 3)
    )
    scores = vectors[:50] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert np.array_equal(exact.ids, np.argsort(-scores)[:, :5])
    assert approximate.n_compared < exact.n_compared < scores.size


def test_exact_sharded_search_handles_ties_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (rng.normal(size=(600, 6)) * rng.uniform(0.1, 3, (600, 1))).tolist(), -40
        )
    )
    vectors |= dict.fromkeys(range(600, 900), vectors[0]) | {
        1000: [1.0, 2.0],
        1001: [-3.0, 0.0],
        1020: [1e-170] * 6,
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [-0.0] * 6,
        *([1.0] * 5 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    input_rows = [
        *vectors.items(),
        *((2000 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    df = make_vectors_df(spark, [*input_rows, input_rows[0], (None, [9.0] * 6)])
    index = build_index(df, shard_components=20_000)
    result_df = nearest_neighbours(
        index, df.filter("vec_id % 20 = 0"), k=7, factor=1, block_components=2000
    )
    assert collect_neighbours(result_df) == brute_force.nearest_neighbours(
        vectors, [n for n in vectors if n % 20 == 0], 7
    )


@pytest.mark.parametrize("options", [{}, {"factor": 5}])
def test_recall_is_high_on_random_unit_vectors(spark, options):
    vectors = np.random.default_rng(2).normal(size=(4000, 64))
    df = make_vectors_df(
        spark,
        list(
            enumerate(
                (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist()
            )
        ),
    )
    index = build_index(df)
    queries = df.filter("vec_id % 40 = 0")
    result_df = nearest_neighbours(index, queries, **options)
    assert 0.95 < recall(result_df, nearest_neighbours(index, queries, factor=1)) <= 1


@pytest.mark.parametrize(
    "lengths",
    [np.append(np.ones(1999), 3), np.random.default_rng(3).lognormal(0, 0.5, 2000)],
    ids=["outlier", "mixed"],
)
def test_default_search_has_full_recall_when_norms_differ(spark, lengths):
    directions = np.random.default_rng(4).normal(size=(len(lengths), 64))
    vectors = dict(
        enumerate(
            (
                directions * (lengths / np.linalg.norm(directions, axis=1))[:, None]
            ).tolist()
        )
    )
    df = make_vectors_df(spark, list(vectors.items()))
    actual = collect_neighbours(
        nearest_neighbours(build_index(df), df.filter("vec_id % 100 = 0"))
    )
    expected = brute_force.nearest_neighbours(vectors, range(0, len(vectors), 100), 20)
    actual_recall = len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) / len(expected)
    assert actual_recall == 1
    assert actual == expected


def test_prunes_shards_of_other_clusters(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 32))
    clustered = centres[rng.integers(30, size=3000)] + rng.normal(0, 0.1, (3000, 32))
    vectors = dict(enumerate(clustered.tolist()))
    metrics = Effort.new(spark)
    df = make_vectors_df(spark, list(vectors.items()))
    index = build_index(df, shard_components=8000)
    result_df = nearest_neighbours(
        index, df.filter("vec_id % 100 = 0"), k=5, effort=metrics
    )
    assert collect_neighbours(result_df) == brute_force.nearest_neighbours(
        vectors, range(0, 3000, 100), 5
    )
    assert index.count() > 30 and metrics.n_visits.value < 0.2 * 30 * index.count()


def test_excludes_pairs_whose_dot_product_overflows(spark):
    df = make_vectors_df(
        spark,
        [
            (0, [1e200, 1e200]),
            (1, [1e200, -1e200]),
            (2, [1e308, 1.7e308]),
            (3, [1.0, 2.0]),
        ],
    )
    assert collect_neighbours(
        nearest_neighbours(build_index(df), df.filter("vec_id = 0"))
    ) == [(0, 1, 3, 1e200 + 2e200)]


@pytest.mark.parametrize("given", [[], [(0, [1.0])], [(0, None)]])
def test_returns_no_rows_when_no_neighbours_exist(spark, given):
    df = make_vectors_df(spark, given)
    assert nearest_neighbours(build_index(df), df).count() == 0
