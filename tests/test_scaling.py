"""Tests for the query plan properties that determine how the jobs scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quotesieve.operators import joins
from quotesieve.operators.day_files import validate_attempts, parse_day_files
from quotesieve.operators.fundamentals import build_report
from quotesieve.operators.directory import extract_link_details, prefilter_pages_by_url
from quotesieve.operators.graphs import compute_shortest_depths
from quotesieve.operators.history import PriceHistory
from quotesieve.operators.inspection import lookup_quotes
from quotesieve.operators.joins import (
    MAX_BLOOM_KEYS_KEY,
    MAX_BROADCAST_ROWS_KEY,
    bloom_join,
    lookup_join,
    lookup_join_by_frequency,
    estimate_effective_rows,
    prefilter_by_keys,
)
from quotesieve.operators.periods import compute_period_totals
from quotesieve.operators.resolution import resolve_urls
from quotesieve.operators.watchlist import EVERY_SCREEN_RULES, build_watchlist
from quotesieve.queries.catalog import discover_queries
from quotesieve.session import new_scratch_path, get_shared_folder
from quotesieve.sources.quote_store import QuoteStore
from quotesieve.sources.site import read_site
from quotesieve.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    collect_values,
    day,
    make_df,
    quote,
    session_setting,
    find_shuffles_with_column,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored(spark, odd_dir):
    return Tables(spark, odd_dir)["stored_quotes"]


def test_screens_share_one_pruned_scan_and_use_no_python_udfs(spark, stored, plan_of):
    plan = plan_of(
        build_watchlist(
            stored,
            day("08-30"),
            make_df(spark, "alert_history", []),
            EVERY_SCREEN_RULES,
        )
    )
    (scan,) = re.findall(r"FileScan.*", plan)
    assert (
        "GreaterThanOrEqual(date,2023-08-01), LessThanOrEqual(date,2024-08-30)" in scan
    )
    assert "open" not in scan.split("ReadSchema")[1]
    assert len(re.findall(r"Sort \[symbol", plan)) == 1
    assert "Python" not in plan


def test_rollup_uses_partial_hash_aggregation_and_one_shuffle(stored, plan_of):
    plan_nodes = re.findall(
        r"\w+Aggregate|Exchange|Sort", plan_of(compute_period_totals(stored, "month"))
    )
    assert plan_nodes == ["HashAggregate", "Exchange", "HashAggregate"]


def test_date_range_prunes_store_partitions(spark, tmp_path, plan_of):
    store = QuoteStore(spark, tmp_path / "store")
    store.add(make_df(spark, "stored_quotes", [quote("08-30", exchange="BSE")]))
    scans = re.findall(
        r"PartitionFilters: \[.*?\]",
        plan_of(PriceHistory(store.read(), day("08-30")).listed()),
    )
    assert len(scans) == 2 and all("2024-08-30" in scan for scan in scans)


def test_crosswalk_is_broadcast_only_within_row_limit(spark, stored, plan_of):
    history = PriceHistory(stored)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "BroadcastHashJoin" in plan_of(history.repaired())
        with session_setting(
            spark, MAX_BROADCAST_ROWS_KEY, str(history.crosswalk.max_rows - 1)
        ):
            assert "Broadcast" not in plan_of(history.repaired())


def test_skewed_key_is_split_when_joined_to_aggregate(spark, plan_of):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, id, -1) AS key", "sha1(string(id))"
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
        session_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"
        ),
    ):
        joined_df = lookup_join(
            df, df.groupBy("key").agg(F.min("id").alias("least")), ["key"]
        )
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "rolling_highs",
        "listing_gaps",
        "alert_forward_returns",
        "top_traded_securities",
        "surge_threshold_sweep",
    ]
    + ["sector_turnover", "listings_behind_alerts", "backtest_screens"],
)
def test_plan_has_no_cross_join_or_single_partition_stage(
    spark, odd_dir, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        plan_of(discover_queries()[name](spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "name", ["company_page_facts", "company_details", "directory_audit"]
)
def test_pages_are_parsed_only_once(spark, odd_dir, plan_of, name):
    assert plan_of(discover_queries()[name](spark, odd_dir)).count("EvalPython") == 1


@pytest.fixture
def plain(spark):
    """Return a session without the library's recommended settings and with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "name", ["company_details", "directory_audit", "statement_series"]
)
def test_only_extracted_page_fields_are_shuffled(plain, odd_dir, name):
    result_df = discover_queries()[name](plain, odd_dir)
    # Tables this small are repartitioned across the cores on read, so that shuffle is expected.
    assert all(
        "REPARTITION_BY_NUM" in plan.splitlines()[0]
        for plan in find_shuffles_with_column(result_df, "html")
    )


def test_pages_are_validated_without_shuffle_or_bloom_filtered_first(
    spark, plain, odd_dir
):
    def find_page_shuffles(session):
        tables = Tables(session, odd_dir)
        site = read_site(tables, pages=tables["site_pages"])
        return find_shuffles_with_column(
            resolve_urls(tables["saved_watchlist"], site), "html"
        )

    assert not find_page_shuffles(spark)
    assert find_page_shuffles(plain) and all(
        "_bits" in plan for plan in find_page_shuffles(plain)
    )


def test_files_are_parsed_without_shuffle_or_bloom_filtered_first(
    spark, plain, odd_dir
):
    def find_file_shuffles(session):
        files_df = Tables(session, odd_dir)["day_files"]
        return find_shuffles_with_column(
            parse_day_files(files_df, validate_attempts(files_df)), "content"
        )

    assert not find_file_shuffles(spark)
    assert ["_bits" in plan for plan in find_file_shuffles(plain)] == [True]


def test_lookup_bloom_filters_quotes_before_its_only_shuffle(plain, odd_dir):
    result_df = lookup_quotes(
        Tables(plain, odd_dir)["stored_quotes"],
        identifiers=["701"],
        symbols=["GOLDETF"],
    )
    assert [
        "_bits" in plan for plan in find_shuffles_with_column(result_df, "close")
    ] == [True]


def test_daily_hits_avoid_day_to_month_join_and_are_not_shuffled(spark, odd_dir):
    hits_df = discover_queries()["daily_screen_hits"](spark, odd_dir)
    assert [
        len(find_shuffles_with_column(hits_df, name))
        for name in ("high", "resumes", "run_date")
    ] == [1, 0, 0]


def test_top_traded_securities_reuses_one_rollup(plain, odd_dir, plan_of):
    assert "FileScan" not in plan_of(
        discover_queries()["top_traded_securities"](plain, odd_dir)
    )


def test_graph_search_writes_each_node_once(plain):
    edges_df = plain.range(6).selectExpr(
        "id AS source", "explode(array(id + 1, 0)) AS target"
    )
    depths_df = compute_shortest_depths(plain.range(1).toDF("node"), edges_df)
    assert collect_values(depths_df, "node", "depth") == [(n, n) for n in range(7)]
    assert (
        plain.read.parquet(depths_df.inputFiles()[0].split("/depth=")[0]).count() == 7
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_join(spark.range(400_000), spark.range(200_000))
    assert (
        filtered_df.filter("id < 200000").count() == 200_000 > filtered_df.count() - 200
    )


def test_prefilter_removes_false_positives_from_saturated_bloom_filter(
    plain, monkeypatch
):
    monkeypatch.setattr(joins, "_BLOOM_WORDS", 1)
    input_df = plain.range(3000)
    keys_df = plain.range(2000).selectExpr("id % 1000 AS id")
    assert bloom_join(input_df, keys_df).count() == 3000
    plain.conf.set(MAX_BLOOM_KEYS_KEY, "10")
    assert sorted(
        collect_values(prefilter_by_keys(input_df, keys_df, "id"), "id")
    ) == list(range(1000))


def test_report_is_unchanged_with_saturated_bloom_filter(spark, odd_dir, monkeypatch):
    tables = Tables(spark, odd_dir)
    site = read_site(tables, pages=tables["site_pages"])
    expected_df = build_report(tables["saved_watchlist"], site)
    monkeypatch.setattr(joins, "_BLOOM_WORDS", 1)
    with session_setting(spark, MAX_BLOOM_KEYS_KEY, "0"):
        actual_df = build_report(tables["saved_watchlist"], site)
    assert [
        len(find_shuffles_with_column(df, "html")) for df in (expected_df, actual_df)
    ] == [0, 1]
    assert_same_rows(actual_df, expected_df)


def test_crawl_parses_only_linked_pages_with_saturated_bloom_filter(
    spark, odd_dir, monkeypatch
):
    pages_df, links_df = (
        Tables(spark, odd_dir)[name] for name in ("site_pages", "company_links")
    )
    expected_df = extract_link_details(links_df, pages_df)
    monkeypatch.setattr(joins, "_BLOOM_WORDS", 1)
    with session_setting(spark, MAX_BLOOM_KEYS_KEY, "0"):
        filtered_df = prefilter_pages_by_url(pages_df, links_df)
        actual_df = extract_link_details(links_df, pages_df)
    assert collect_values(filtered_df, "url") == collect_values(
        expected_df.select("url").distinct(), "url"
    )
    assert [
        len(find_shuffles_with_column(df, "html")) for df in (expected_df, actual_df)
    ] == [0, 1]
    assert_same_rows(actual_df, expected_df)


def test_hot_keys_are_broadcast_and_other_keys_are_shuffled(plain, plan_of):
    plain.conf.set(MAX_BROADCAST_ROWS_KEY, "10")
    df = plain.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    lookup_df = df.groupBy("key").agg(
        F.min("id").alias("least"), F.count("*").alias("n_uses")
    )
    joined_df = lookup_join_by_frequency(df, lookup_df, "key", "n_uses")
    assert sorted(collect_values(joined_df, "id", "least")) == [
        (n, n if n % 3 else 0) for n in range(3000)
    ]
    assert re.search("SortMergeJoin.*LeftAnti", plan_of(joined_df), re.DOTALL)


def test_long_keys_increase_broadcast_size_estimate(spark):
    assert (
        estimate_effective_rows(
            spark.range(10).selectExpr("repeat('x', 128000) AS url")
        )
        > 10_000
    )


def test_scratch_path_is_in_shared_folder(spark):
    assert spark.conf.get("spark.checkpoint.dir", "quotesieve-") in new_scratch_path(
        spark, "anything"
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
