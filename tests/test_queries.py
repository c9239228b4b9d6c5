"""Compare every query that has an exact result with its SQL definition or a brute-force implementation."""

from functools import cache

import pytest

from quotesieve.operators.joins import MAX_BROADCAST_ROWS_KEY
from quotesieve.queries.catalog import discover_queries
from quotesieve.queries.definitions import has_sql_definition
from tests.brute_force import LoadQueries, SiteQueries, parse_file_records
from tests.support import (
    assert_same_rows,
    collect_values,
    read_table,
    run_queries,
    run_sql,
    session_setting,
)

QUERIES = discover_queries()
BRUTE_FORCE_QUERIES = [
    name for name in QUERIES if hasattr(SiteQueries, name) or hasattr(LoadQueries, name)
]
EXACT_QUERIES = [
    name for name in QUERIES if has_sql_definition(name) or name in BRUTE_FORCE_QUERIES
]


@cache
def brute_force(kind, folder):
    return kind(folder)


def brute_force_rows(folder, query_name):
    return list(
        getattr(
            brute_force(
                SiteQueries if hasattr(SiteQueries, query_name) else LoadQueries, folder
            ),
            query_name,
        )()
    )


def expected_rows(folder, query_name):
    expected = (
        run_sql(folder, query_name)
        if has_sql_definition(query_name)
        else brute_force_rows(folder, query_name)
    )
    assert expected, "the input is too plain to test this query"
    return expected


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_queries(request, spark, data_dir)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query(results, data_dir, name):
    assert_same_rows(results[name].result(), expected_rows(data_dir, name))


@pytest.mark.parametrize(
    "name", [name for name in BRUTE_FORCE_QUERIES if has_sql_definition(name)]
)
def test_sql_and_brute_force_agree(data_dir, name):
    assert_same_rows(run_sql(data_dir, name), brute_force_rows(data_dir, name))


@pytest.mark.parametrize(
    "name",
    [
        "repair_identifiers",
        "daily_screen_hits",
        "fresh_report",
        "company_details",
        "crawl_depth",
    ]
    + ["fundamentals_report", "lookup_quotes", "read_day_files"],
)
def test_result_is_unchanged_with_broadcast_disabled(spark, odd_dir, name):
    with (
        session_setting(spark, MAX_BROADCAST_ROWS_KEY, "0"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        assert_same_rows(QUERIES[name](spark, odd_dir), expected_rows(odd_dir, name))


def test_unreadable_downloads(spark, data_dir):
    def get_segment_key(row):
        return row["exchange"], row["file_name"], row["segment"]

    attempts = read_table(data_dir, "day_files")
    parsed_segments = {
        get_segment_key(row) for row in attempts if parse_file_records(row) is not None
    }
    expected = [
        (row["file_id"], get_segment_key(row) in parsed_segments)
        for row in attempts
        if parse_file_records(row) is None
    ]
    assert sorted(
        collect_values(
            QUERIES["unreadable_downloads"](spark, data_dir), "file_id", "made_good"
        )
    ) == sorted(expected)
