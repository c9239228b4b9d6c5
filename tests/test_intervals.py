"""Tests for range and overlap joins, checked against a brute-force pairwise comparison."""

import random
import re
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quotesieve.operators.intervals import (
    BIN_KEYS,
    IntervalBins,
    overlap_join,
    find_overlapping_pairs,
    range_join,
)
from quotesieve.operators.joins import tiled_join
from quotesieve.operators.symbols import listings_behind_alerts, find_symbol_overlaps
from quotesieve.schemas import LONG, STRING, record
from quotesieve.session import create_literal_df
from tests.support import alert, collect_values, day, make_df, quote


def random_intervals(seed, count):
    """Generate (key, id, start, end) rows of widely varying length, with nulls, duplicates and reversed bounds."""
    rng, intervals = random.Random(seed), []
    for row_id in range(count):
        start = rng.randrange(-70, 70)
        end = rng.choice(
            [start + rng.choice([-3, 0, 0, 1, 3, 4, 15, 16, 64, 10**15]), start, None]
        )
        intervals.append(
            (
                rng.choice(["a", "a", "b", None]),
                row_id,
                rng.choice([start] * 20 + [None]),
                end,
            )
        )
    return intervals + intervals[:5]


def table(spark, intervals, suffix=""):
    return create_literal_df(
        spark,
        intervals,
        record(key=STRING, **{f"{name}{suffix}": LONG for name in ("n", "lo", "hi")}),
    )


def intervals_overlap(a, b):
    return None not in (*a, *b) and a[0] == b[0] and max(a[2], b[2]) <= min(a[3], b[3])


@pytest.mark.parametrize("tile_rows", [3, 1000])
def test_interval_joins_return_each_pair_once(spark, tile_rows):
    left = random_intervals(1, 200)
    right = random_intervals(2, 200)
    left_df = table(spark, left)
    right_df = table(spark, right, "2")
    options = {"keys": ["key"], "tile_rows": tile_rows}

    result_df = overlap_join(left_df, ("lo", "hi"), right_df, ("lo2", "hi2"), **options)
    assert sorted(collect_values(result_df, "n", "n2")) == sorted(
        (a[1], b[1]) for a in left for b in right if intervals_overlap(a, b)
    )

    result_df = range_join(left_df, "lo", right_df, ("lo2", "hi2"), **options)
    points = [(key, row_id, start, start) for key, row_id, start, _ in left]
    assert sorted(collect_values(result_df, "n", "n2")) == sorted(
        (a[1], b[1]) for a in points for b in right if intervals_overlap(a, b)
    )

    result_df = find_overlapping_pairs(
        left_df, ("lo", "hi"), identity="n", **options
    ).selectExpr("a.n AS a", "b.n AS b")
    expected_pairs = (
        tuple(sorted((a[1], b[1])))
        for a, b in combinations(left, 2)
        if intervals_overlap(a, b) and a != b
    )
    assert sorted(collect_values(result_df, "a", "b")) == sorted(expected_pairs)


def test_range_join_on_timestamps_without_join_key(spark):
    hours_df = spark.range(48).selectExpr("id", "timestamp_seconds(id * 3600) AS at")
    interval_df = spark.sql(
        "SELECT timestamp_seconds(22 * 3600) AS dusk, timestamp_seconds(26 * 3600 - 1) AS dawn"
    )
    assert sorted(
        collect_values(range_join(hours_df, "at", interval_df, ("dusk", "dawn")), "id")
    ) == [22, 23, 24, 25]


def test_each_interval_maps_to_at_most_two_bins(spark):
    bins = IntervalBins([4**power for power in range(31)])
    binned_df = bins.of_intervals(
        table(spark, random_intervals(3, 300)).distinct(), F.col("lo"), F.col("hi")
    )
    assert set(
        collect_values(
            binned_df.groupBy("n").agg(F.count_distinct(*BIN_KEYS).alias("n_bins")),
            "n_bins",
        )
    ) == {1, 2}


def test_skewed_symbol_is_joined_on_time_bins(spark, capsys):
    """With 100,000 consecutive ISINs for one symbol, joining on symbol alone would produce five billion pairs."""
    listings_df = spark.range(100_000).selectExpr(
        "'NSE' AS exchange", "'HOT' AS symbol", "string(id) AS isin", "id"
    )
    start_date = F.date_from_unix_date(F.col("id").cast("int"))
    overlaps_df = find_symbol_overlaps(
        listings_df.withColumn(
            "date", F.explode(F.array(start_date, F.date_add(start_date, 1)))
        )
    )
    assert collect_values(overlaps_df.groupBy("n_days").count(), "n_days", "count") == [
        (1, 99_999)
    ]
    overlaps_df.explain()
    assert not re.search("Cartesian|NestedLoop", capsys.readouterr().out)


def test_tiled_join_spreads_skewed_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(600).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    partition_sizes = collect_values(
        tiled_join(left_df, right_df, ["key"], 50)
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 600**2 > 4 * max(partition_sizes)


def test_symbol_overlaps_match_hand_computed_values(spark):
    base_date = day("08-01")
    listing_ranges = [
        ("NSE", "ZZ1", date.min, base_date),
        ("BSE", "ZZ1", base_date, base_date),
        ("BSE", "ZZ2", base_date, date.max),
    ]
    listing_ranges.append(
        ("NSE", "ZZ0", base_date + timedelta(1), base_date + timedelta(10))
    )
    quotes = [
        quote(trade_date, exchange=exchange, isin=isin)
        for exchange, isin, *bounds in listing_ranges
        for trade_date in bounds
    ]
    result_df = find_symbol_overlaps(
        make_df(
            spark,
            "stored_quotes",
            [*quotes, quote(base_date, symbol="alpha", isin="ZZ9")],
        )
    )
    assert collect_values(
        result_df, "exchange_a", "isin_a", "isin_b", "first_date", "n_days"
    ) == [
        ("BSE", "ZZ1", "ZZ2", base_date, 1),
        ("NSE", "ZZ0", "ZZ2", base_date + timedelta(1), 10),
        ("NSE", "ZZ1", "ZZ2", base_date, 1),
    ]


def test_alerts_are_not_broadcast_when_size_estimate_ignores_replication(spark, capsys):
    quotes_df = make_df(
        spark,
        "stored_quotes",
        [quote("01-02"), quote("08-30"), quote("05-15", isin="ZZ2")],
    )
    result_df = listings_behind_alerts(
        make_df(spark, "alert_history", [alert("05-15", "any")]), quotes_df
    )
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(collect_values(result_df, "isin", "is_alerted")) == [
        ("ZZ1", True),
        ("ZZ2", False),
    ]
