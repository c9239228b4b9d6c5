"""Tests for the output files of the report, the directory jobs and the daily job."""

import csv
from dataclasses import replace

import pytest

from quotesieve.operators.extraction import SERIES_FIELDS, ExtractionRules
from quotesieve.operators.fundamentals import (
    NO_MATCH_TEXT,
    REPORT_SCHEMA,
    build_report,
    format_report,
)
from quotesieve.plans import daily, directory
from quotesieve.plans.reporting import write_watchlist_report
from quotesieve.queries.directory import index_coverage, reimport_directory
from quotesieve.queries.reports import latest_report, statement_series
from quotesieve.sources.directory import open_directory
from quotesieve.sources.partitioned import PartitionedTable
from quotesieve.sources.site import read_site
from quotesieve.sources.snapshots import SnapshotTable
from quotesieve.sources.tables import Tables
from quotesieve.sources.workspace import Workspace
from tests import brute_force
from tests.odd_tables import SELECTORS
from tests.support import (
    assert_same_rows,
    collect_values,
    day,
    make_df,
    read_table,
    rows,
    run_sql,
    stop_after,
    write_tables,
)


def read_csv_rows(folder):
    """Return the rows of all CSV files in a folder, in file name order."""
    csv_rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows += csv.DictReader(file)
    return csv_rows


def displayed(row):
    """Return the expected display cells for a typed report row, leaving numeric values unformatted."""
    series_values = [
        value for name in SERIES_FIELDS for value in [*(row[name] or [None] * 5), None]
    ]
    cells = [
        row["symbol"],
        row["isin"],
        row["exchange"],
        row["filter"],
        row["market_cap"],
        *series_values,
        row["date_str"],
    ]
    return dict(
        enumerate(
            (
                ("" if row["status"] == "matched" else NO_MATCH_TEXT)
                if cell is None
                else cell
            )
            for cell in cells
        )
    )


def read_back(row):
    return {
        n: float(cell) if 4 <= n < 53 and cell not in ("", NO_MATCH_TEXT) else cell
        for n, cell in enumerate(row.values())
    }


def test_latest_report_matches_typed_report(spark, data_dir):
    expected = map(displayed, brute_force.SiteQueries(data_dir).fundamentals_report())
    assert_same_rows(map(read_back, rows(latest_report(spark, data_dir))), expected)


def test_display_report_is_overwritten_and_sorts_matched_rows_first(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    for n_rows in (3, None):
        typed_df = write_watchlist_report(
            tables.path("saved_watchlist"), read_site(tables), str(tmp_path), n_rows
        )
    csv_rows = read_csv_rows(tmp_path / "latest/display")
    assert_same_rows(map(read_back, csv_rows), map(displayed, rows(typed_df)))
    headers = list(csv_rows[0])
    assert headers[:6] == [
        "SYMBOL",
        "ISIN",
        "EXCHANGE",
        "FILTER",
        "MARKET_CAP",
        "CONSOLIDATED RNW5",
    ]
    assert headers[-3:] == ["STANDALONE DE1", "BLANK 7", "DATE_STR"]
    unmatched_flags = [row["MARKET_CAP"] == NO_MATCH_TEXT for row in csv_rows]
    assert unmatched_flags == sorted(unmatched_flags) and len(set(unmatched_flags)) == 2


def test_report_without_matches_preserves_rows_and_columns(spark, odd_dir):
    site = replace(
        read_site(Tables(spark, odd_dir)), pages=make_df(spark, "site_pages", [])
    )
    report_df = build_report(
        make_df(spark, "saved_watchlist", [{"isin": "ZZ1", "symbol": "A"}, {}]), site
    )
    assert report_df.columns == REPORT_SCHEMA.names
    assert sorted(
        list(row).count(NO_MATCH_TEXT) for row in format_report(report_df).collect()
    ) == [52, 54]


def test_missing_extraction_rule_raises():
    with pytest.raises(ValueError, match="no extraction rule for standalone_np"):
        ExtractionRules(
            {
                field: text
                for field, text in SELECTORS.items()
                if field != "standalone_np"
            }
        )


def test_daily_job_is_idempotent_across_failures_and_reruns(spark, odd_dir, tmp_path):
    def run_job():
        return daily.run_daily(spark, day("09-13"), odd_dir, str(tmp_path / "out"))

    # Each run fails one step later: mid-import (twice), after writing new days but before recording them, after saving the watchlist.
    for n_writes in (1, 2, 2, 2):
        with stop_after(PartitionedTable, "replace", n_writes):
            run_job()
    expected_quotes = brute_force.updated_store(odd_dir)
    watchlist = run_sql(
        odd_dir, "daily_watchlist", day("09-13"), stored_quotes=expected_quotes
    )
    assert_same_rows(
        run_job(), brute_force.SiteQueries(odd_dir).fundamentals_report(watchlist)
    )

    workspace = Workspace(spark, tmp_path / "out")
    assert_same_rows(workspace.quotes.read(), expected_quotes)
    expected_alerts = read_table(odd_dir, "alert_history") + [
        row | {"run_date": day("09-13")} for row in watchlist
    ]
    assert_same_rows(workspace.alerts.read(), expected_alerts)
    assert len(read_csv_rows(tmp_path / "out/final/20240913/display")) == len(watchlist)


def test_directory_refresh_is_idempotent(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    directory_table = open_directory(spark, tmp_path / "directory")
    links_df = tables["company_links"]
    pages_df = tables["site_pages"]
    first_run = directory.refresh_directory(
        directory_table,
        links_df,
        pages_df,
        str(tmp_path / "1"),
        tables["company_directory"],
    )
    assert first_run.n_added and first_run.n_companies == first_run.n_added + len(
        read_table(odd_dir, "company_directory")
    )
    assert first_run.n_links == len(read_table(odd_dir, "company_links"))
    assert directory.refresh_directory(
        directory_table, links_df, pages_df, str(tmp_path / "2")
    ) == first_run._replace(n_added=0)
    names = [
        row.name
        for row in directory_table.read()
        .orderBy("_metadata.file_name", "_metadata.row_index")
        .collect()
    ]
    assert names == sorted(names)
    assert not spark.read.parquet(str(tmp_path / "2/details")).isEmpty()


def test_interrupted_crawl_resumes_from_intermediate_results(spark, odd_dir, tmp_path):
    directory_table = open_directory(spark, tmp_path / "directory")
    pages_df = Tables(spark, odd_dir)["site_pages"]
    with stop_after(SnapshotTable, "write"):
        directory.crawl_directory(directory_table, pages_df, str(tmp_path / "work"))
    directory.crawl_directory(
        directory_table, pages_df.limit(0), str(tmp_path / "work")
    )
    assert_same_rows(
        directory_table.read().drop("added"),
        brute_force.SiteQueries(odd_dir).rebuild_directory(),
    )

    other_table = open_directory(spark, tmp_path / "elsewhere")
    directory.crawl_directory(other_table, pages_df.limit(0), str(tmp_path / "work"))
    assert_same_rows(
        other_table.read().drop("added"), directory_table.read().drop("added")
    )


def test_directory_export_has_one_column_per_label_and_is_sorted_by_name(
    spark, odd_dir, tmp_path
):
    directory.export_directory(
        Tables(spark, odd_dir)["company_directory"], str(tmp_path / "csv")
    )
    csv_rows = read_csv_rows(tmp_path / "csv")
    assert [row["name"] for row in csv_rows] == sorted(
        row["name"] for row in read_table(odd_dir, "company_directory")
    )
    assert list(csv_rows[0]) == [
        "name",
        "url",
        "isin",
        "label:",
        "label:%53ector",
        "a.b`c",
        "bse",
        "label:name",
        "nse",
        "sector",
    ]


def test_directory_export_import_round_trip(spark, data_dir):
    def deduplicate_attrs(attrs):
        values = {
            pair["label"]: pair["value"]
            for pair in attrs or []
            if pair and pair["label"] is not None
        }
        return [
            {"label": label, "value": values[label]}
            for label in sorted(values)
            if values[label] is not None
        ]

    expected = [
        row | {"attrs": deduplicate_attrs(row["attrs"])}
        for row in read_table(data_dir, "company_directory")
    ]
    assert_same_rows(reimport_directory(spark, data_dir), expected)


def test_directory_round_trip_with_many_labels(spark, tmp_path):
    attrs = [{"label": f"label {n:05d}", "value": str(n)} for n in range(21_000)]
    entries = [
        {"name": f"c{n}", "url": "", "isin": None, "attrs": attrs[n::100]}
        for n in range(100)
    ]
    assert_same_rows(
        reimport_directory(spark, write_tables(tmp_path, company_directory=entries)),
        entries,
    )


def test_stray_tag_between_rows_does_not_change_statement_series(
    spark, odd_dir, tmp_path
):
    pages = read_table(odd_dir, "site_pages")
    malformed_pages = [
        page | {"html": page["html"] and page["html"].replace("</tr>", "</tr><br>")}
        for page in pages
    ]
    folder = write_tables(
        tmp_path,
        site_pages=malformed_pages,
        page_selectors=read_table(odd_dir, "page_selectors"),
    )
    assert malformed_pages != pages
    assert_same_rows(
        statement_series(spark, folder),
        brute_force.SiteQueries(odd_dir).statement_series(),
    )


def test_index_coverage(spark, odd_dir):
    actual = collect_values(
        index_coverage(spark, odd_dir), "section_pos", "page_no", "status"
    )
    saved = [(0, 1), (1, 1), (1, 2), (1, 10), (27, 1)]
    missing = [(1, 3), *((section, 1) for section in range(3, 27))]
    expected = {"saved": saved, "failed": [(2, 1)], "missing": missing}
    assert sorted(actual) == sorted(
        (*page, status) for status in expected for page in expected[status]
    )
