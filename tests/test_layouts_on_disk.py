"""Tests that storage layouts avoid page shuffles, skip data in quote lookups, and need no extra validation scans."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotesieve.operators.crawling import get_page_references, count_references_by_url
from quotesieve.operators.inspection import lookup_quotes
from quotesieve.sources import checked_write, quote_index
from quotesieve.sources.checked_write import InvariantViolationError, write_checked
from quotesieve.sources.page_archive import BUCKETS_KEY, PageArchive
from quotesieve.sources.quote_index import QuoteIndex
from quotesieve.sources.quote_store import QuoteStore
from quotesieve.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    collect_values,
    make_df,
    quote,
    rows_written,
    session_setting,
    find_shuffles_with_column,
)


def pages(spark, page_ids, html):
    return make_df(
        spark,
        "site_pages",
        [{"url": f"page/{page_id}", "html": html} for page_id in page_ids],
    )


def test_archive_append_is_incremental_and_reads_return_latest_version(spark, tmp_path):
    archive = PageArchive(spark, tmp_path / "it's here")
    assert archive.read().isEmpty()
    archive.append(pages(spark, range(900), "old"))
    with rows_written(tmp_path) as row_counts:
        archive.append(pages(spark, range(870, 920), "new"))
    assert row_counts == [50]
    assert collect_values(archive.read().groupBy("html").count(), "html", "count") == [
        ("new", 50),
        ("old", 870),
    ]


def test_bucketed_pages_join_without_shuffle_in_new_session(spark, odd_dir, tmp_path):
    with session_setting(spark, BUCKETS_KEY, "5"):
        for _ in range(2):
            PageArchive(spark, tmp_path).append(Tables(spark, odd_dir)["site_pages"])
    for table in spark.catalog.listTables(pattern="pages_*"):
        spark.sql(f"DROP TABLE {table.name}")

    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    archive = PageArchive(new_session, tmp_path)
    tables = Tables(new_session, odd_dir)
    references_df = count_references_by_url(
        *(
            tables[name]
            for name in ("company_links", "search_results", "company_directory")
        )
    )
    bucketed_df = get_page_references(
        archive.read(), archive.dealt_alike(references_df)
    )
    unbucketed_df = get_page_references(tables["site_pages"], references_df)
    assert (
        archive.n_buckets == 5
        and find_shuffles_with_column(unbucketed_df, "html")
        and not find_shuffles_with_column(bucketed_df, "html")
    )
    assert_same_rows(bucketed_df, unbucketed_df)


def count_scanned_rows(df):
    """Return the number of rows output by the Parquet scan. The plan must have a single scan and no shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.fixture(scope="module")
def many_quotes(spark):
    """Return 50 days of quotes for 2,000 securities whose symbols and codes sort differently from their ISINs."""
    security_id = F.col("id") % 2000
    template_df = make_df(spark, "stored_quotes", [quote("08-01")])
    numeric_ids = {
        "isin": security_id,
        "symbol": security_id * 7919 % 2000,
        "alt_id": security_id * 104729 % 2000,
    }
    identifier_cols = {
        name: F.format_string(f"{name}%04d", numeric_id)
        for name, numeric_id in numeric_ids.items()
    }
    dated_df = (
        spark.range(100_000)
        .crossJoin(template_df)
        .withColumn("date", F.expr("date_add(date, int(id DIV 2000))"))
    )
    return dated_df.withColumns(identifier_cols).drop("id")


@pytest.fixture(
    scope="module", params=["true", "false"], ids=["dictionaries", "bloom_filters"]
)
def index(request, spark, many_quotes, tmp_path_factory):
    with session_setting(spark, "parquet.enable.dictionary", request.param):
        return QuoteIndex.write(
            many_quotes,
            tmp_path_factory.mktemp("index") / "quotes",
            rows_per_group=2000,
        )


@pytest.mark.parametrize(
    "wanted",
    [
        {"identifiers": ["isin1234"]},
        {"identifiers": ["alt_id1234"]},
        {"symbols": ["symbol1234"]},
    ],
    ids=str,
)
def test_single_security_lookup_prunes_row_groups(index, many_quotes, wanted):
    assert_same_rows(index.lookup(**wanted), lookup_quotes(many_quotes, **wanted))
    assert 50 <= count_scanned_rows(index.lookup(**wanted)) <= 4000


def test_lookup_handles_many_keys_and_no_keys(spark, index, monkeypatch):
    keys_df = spark.range(30).selectExpr(
        "if(id = 0, NULL, format_string('isin%04d', id))"
    )
    assert (
        index.lookup(keys_df).count() == 29 * 50
        and count_scanned_rows(index.lookup(keys_df)) <= 4000
    )
    assert index.lookup().isEmpty()
    monkeypatch.setattr(quote_index, "MAX_PUSHED_VALUES", 5)
    assert index.lookup(keys_df).count() == 29 * 50


def test_large_partition_is_sorted_by_isin_for_parquet_page_skipping(spark, tmp_path):
    template_df = make_df(spark, "stored_quotes", [quote("08-01")])
    store = QuoteStore(spark, tmp_path)
    store.add(
        spark.range(200_000)
        .crossJoin(template_df)
        .withColumn("isin", F.expr("string(id * 7919 % 200000)"))
    )
    assert 1 <= count_scanned_rows(store.read().filter("isin = '54321'")) <= 40_000


def write_nine_rows(spark, output_dir, transform, **extra_metrics):
    return write_checked(
        spark.range(9),
        transform,
        f"{output_dir}/table",
        {"n_rows": F.count("*")},
        extra_metrics,
    )


def test_checked_write_scans_source_once(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(checked_write, "_measure")
    result = write_nine_rows(
        spark, tmp_path, lambda df: df.selectExpr("2 * id AS id"), greatest=F.max("id")
    )
    assert result.metrics == {"n_rows": 9, "greatest": 16}
    assert pq.read_table(tmp_path / "table").num_rows == 9


@pytest.mark.parametrize(("condition", "left"), [("id != 3", 8), ("false", 0)])
def test_checked_write_detects_dropped_rows(spark, tmp_path, condition, left):
    with pytest.raises(InvariantViolationError, match=f"n_rows went from 9 to {left}"):
        write_nine_rows(spark, tmp_path, lambda df: df.filter(condition))


def test_checked_write_tolerates_double_counted_task_metrics(
    spark, tmp_path, monkeypatch
):
    counts = iter([12, 9])
    monkeypatch.setattr(
        checked_write.Observation, "get", property(lambda _: {"n_rows": next(counts)})
    )
    assert write_nine_rows(spark, tmp_path, lambda df: df).metrics == {"n_rows": 9}
