"""Tests that every query succeeds on empty tables, as it must on a first run."""

import pytest

from quotesieve.queries.catalog import discover_queries
from quotesieve.sources.tables import TABLE_SCHEMAS
from tests.odd_tables import SELECTORS
from tests.support import run_queries, write_tables

# These queries report missing data, so they return rows even when the input is empty.
GAP_REPORTING_QUERIES = (
    "plan_ingest",
    "ingest_status",
    "index_coverage",
    "download_day_files",
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    selector_rows = [
        {"field": field, "identifier": selector}
        for field, selector in SELECTORS.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(TABLE_SCHEMAS, ()) | {"page_selectors": selector_rows}
    )


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    return run_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", discover_queries())
def test_query_on_empty_tables(results, name):
    assert bool(results[name].result()) == (name in GAP_REPORTING_QUERIES)
