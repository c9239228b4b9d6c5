"""Streaming results must be independent of micro-batch boundaries, arrival order and restarts."""

import random
import shutil
from datetime import UTC, datetime, timedelta
from unittest.mock import patch

import pytest

from quotesieve.operators.history import PriceHistory
from quotesieve.operators.periods import ROWS_PER_TASK_KEY
from quotesieve.operators.replay import replay
from quotesieve.operators.watchlist import EVERY_SCREEN_RULES
from quotesieve.sources.landing import read_landed_files
from quotesieve.sources.site import read_site
from quotesieve.sources.tables import Tables
from quotesieve.streaming.enrichment import AlertReportStream, DirectoryStream
from quotesieve.streaming.journal import Journal
from quotesieve.streaming.quotes import DayFileStream, QuoteUpsertStream
from quotesieve.streaming.screening import AlertStream, TrailingHighStream
from tests import brute_force
from tests.odd_tables import DATES
from tests.support import (
    HEADER,
    alert,
    assert_same_rows,
    collect_values,
    day,
    day_file,
    write_landing_file,
    make_df,
    quote,
    read_table,
    rows_written,
    run_sql,
    session_setting,
    find_shuffles_with_column,
    stop_after,
    unreadable,
)


@pytest.fixture
def shuffled_run(odd_dir, tmp_path):
    """Run a job on a table split into three random batches, restarting it just before the second is committed."""

    def run(job_factory, table):
        rows = read_table(odd_dir, table)
        random.Random(0).shuffle(rows)
        for batch_index in range(3):
            write_landing_file(tmp_path / "landing", table, rows[batch_index::3])
        job = job_factory(tmp_path / "job")
        with stop_after(job, "process", 2):
            job.run(tmp_path / "landing", max_files=1)
        job = job_factory(tmp_path / "job")
        job.run(tmp_path / "landing", max_files=1)
        return job

    return run


@pytest.fixture(scope="module")
def crosswalk(spark, odd_dir):
    return PriceHistory(Tables(spark, odd_dir)["stored_quotes"]).crosswalk


def test_day_file_stream_matches_reference(spark, odd_dir, shuffled_run):
    job = shuffled_run(lambda job_dir: DayFileStream(spark, job_dir), "day_files")
    assert_same_rows(job.result(), brute_force.downloaded_quotes(odd_dir))
    unreadable_files = [
        row
        for row in read_table(odd_dir, "day_files")
        if brute_force.parse_file_records(row) is None
    ]
    assert collect_values(job.unreadable(), "file_id") == collect_values(
        unreadable_files, "file_id"
    )


def test_upsert_stream_matches_reference(spark, odd_dir, shuffled_run):
    job = shuffled_run(lambda job_dir: QuoteUpsertStream(spark, job_dir), "raw_quotes")
    assert_same_rows(job.result(), run_sql(odd_dir, "stream_quote_upserts"))


def test_trailing_high_state_retains_at_most_52_weeks(
    spark, odd_dir, shuffled_run, crosswalk
):
    job = shuffled_run(
        lambda job_dir: TrailingHighStream(spark, job_dir, crosswalk), "stored_quotes"
    )
    assert_same_rows(job.result(), run_sql(odd_dir, "stream_trailing_highs"))
    retained_df = job.standing().join(job.result(), ["exchange", "symbol", "isin"])
    assert retained_df.filter("datediff(last_date, date) > 364").isEmpty()


def test_alert_stream_matches_reference(spark, odd_dir, shuffled_run, crosswalk):
    job = shuffled_run(
        lambda job_dir: AlertStream(spark, job_dir, crosswalk), "stored_quotes"
    )
    expected = brute_force.LoadQueries(odd_dir).stream_alerts()
    assert_same_rows(job.result().select(*expected[0]), expected)


def test_alert_report_stream_matches_reference(spark, odd_dir, shuffled_run):
    job = shuffled_run(
        lambda job_dir: AlertReportStream(
            spark, job_dir, read_site(Tables(spark, odd_dir))
        ),
        "alert_history",
    )
    assert_same_rows(
        job.result(), brute_force.SiteQueries(odd_dir).stream_alert_reports()
    )


def test_directory_stream_matches_reference(spark, odd_dir, shuffled_run):
    links_df, initial_df = (
        Tables(spark, odd_dir)[name] for name in ("company_links", "company_directory")
    )
    job = shuffled_run(
        lambda job_dir: DirectoryStream(spark, job_dir, links_df, initial_df),
        "site_pages",
    )
    assert_same_rows(job.result(), brute_force.SiteQueries(odd_dir).refresh_directory())


def test_late_quote_retracts_invalidated_alert(spark, tmp_path, crosswalk):
    job = AlertStream(spark, tmp_path / "job", crosswalk)
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        "stored_quotes",
        [quote("05-15", 10, 1), quote("08-30", 20, 1_000_000)],
    )
    job.run(landing_dir)
    assert collect_values(job.result(), "run_date") == [day("08-30")]
    write_landing_file(landing_dir, "stored_quotes", [quote("04-01", 10, 5_000_000)])
    job.run(landing_dir)
    assert job.result().isEmpty()


def test_redelivered_download_is_deduplicated_and_earliest_attempt_wins(
    spark, tmp_path
):
    job = DayFileStream(spark, tmp_path / "job")
    landing_dir = tmp_path / "landing"
    now = datetime.now(UTC)
    attempt = {
        "exchange": "BSE",
        "file_name": "20240904.csv",
        "segment": 0,
        "http_status": 200,
    }
    for _ in range(2):
        write_landing_file(
            landing_dir,
            "day_files",
            [attempt | {"file_id": 1, "fetched_at": now, "content": day_file("BSE")}],
        )
    job.run(landing_dir, max_files=1)
    assert collect_values(job.result(), "symbol") == ["ALPHA"]
    write_landing_file(
        landing_dir,
        "day_files",
        [
            attempt
            | {
                "file_id": 2,
                "fetched_at": now - timedelta(1),
                "content": HEADER.encode(),
            }
        ],
    )
    job.run(landing_dir)
    assert job.result().isEmpty()


def test_day_file_stream_reads_raw_files_from_directory(spark, tmp_path):
    (tmp_path / "in/bse").mkdir(parents=True)
    (tmp_path / "in/bse/20240904.csv").write_bytes(day_file("BSE"))
    job = DayFileStream(spark, tmp_path / "job")
    job.consume(read_landed_files(spark.readStream, str(tmp_path / "in")))
    assert collect_values(job.result(), "exchange", "date") == [("BSE", day("09-04"))]


@pytest.fixture
def send(tmp_path):
    def run(job, table, rows):
        write_landing_file(tmp_path / "landing", table, rows)
        job.run(tmp_path / "landing")

    return run


def test_trailing_highs_update_state_only_for_listings_in_batch(
    spark, tmp_path, send, crosswalk
):
    job = TrailingHighStream(spark, tmp_path / "job", crosswalk)
    send(
        job, "stored_quotes", [quote("09-03", 10, symbol=f"S{n}") for n in range(2000)]
    )
    send(job, "stored_quotes", [quote("09-04", 9, symbol=f"S{n}") for n in range(228)])
    assert job.state(readChangeFeed=True, changeStartBatchId=1).count() == 228
    counts_df = job.result().groupBy("last_date", "high_max").count()
    assert collect_values(counts_df, "last_date", "high_max", "count") == [
        (day("09-03"), 10, 1772),
        (day("09-04"), 10, 228),
    ]
    assert not list(tmp_path.glob("job/**/*.parquet"))


def test_incremental_alerts_do_not_read_quotes_from_earlier_months(
    spark, odd_dir, tmp_path, send, crosswalk
):
    job = AlertStream(spark, tmp_path / "job", crosswalk)
    send(
        job,
        "stored_quotes",
        [*read_table(odd_dir, "stored_quotes"), quote("05-15", 10, 1)],
    )
    old_quote_files = [
        path
        for path in tmp_path.glob("job/quotes/**/*.parquet")
        if "month=2024-09" not in str(path)
    ]
    with unreadable(
        [*old_quote_files, *tmp_path.glob("job/alerts/run_date=2024-0[1-6]*/*.parquet")]
    ):
        send(job, "stored_quotes", [quote("09-04", 20, 1_000_000)])
    assert collect_values(job.result().filter("symbol = 'ALPHA'"), "run_date") == [
        day("09-04")
    ]


def test_alert_stream_writes_daily_rows_and_aggregates_completed_months(
    spark, tmp_path, send, crosswalk
):
    job = AlertStream(spark, tmp_path / "job", crosswalk)

    def count_rows_written(quotes):
        with (
            rows_written(tmp_path / "job/quotes") as daily_count,
            rows_written(tmp_path / "job/totals") as monthly_count,
        ):
            send(job, "stored_quotes", quotes)
        return *daily_count, *monthly_count

    assert count_rows_written([quote("05-14", 10, 1), quote("05-15", 10, 1)] * 500) == (
        2,
        0,
    )
    assert count_rows_written([quote("08-29", 20, 200)] * 1000) == (1, 1)
    assert count_rows_written([quote("08-30", 20, 200)] * 1000) == (1, 0)
    assert collect_values(job.result(), "run_date") == [day("08-30")]


def test_alert_stream_repartitions_batch_by_rows_per_task(spark, tmp_path, crosswalk):
    job = AlertStream(spark, tmp_path / "job", crosswalk)
    n_tasks = spark.sparkContext.defaultParallelism + 3
    batch_df = make_df(
        spark,
        "stored_quotes",
        [quote("08-30", symbol=f"S{n}") for n in range(10 * n_tasks)],
    )
    with (
        session_setting(spark, ROWS_PER_TASK_KEY, "10"),
        patch.object(
            Journal, "record", autospec=True, side_effect=Journal.record
        ) as mock_record,
    ):
        job.process(batch_df, 0)
    _, daily_df, _ = mock_record.call_args.args
    (shuffle,) = find_shuffles_with_column(daily_df, "date")
    assert f", {n_tasks}), REPARTITION_BY_NUM" in shuffle.splitlines()[0]
    assert daily_df.count() == 10 * n_tasks


def test_alert_stream_resumes_from_journal_of_unaggregated_quotes(
    spark, tmp_path, send, crosswalk
):
    partition_dir = tmp_path / "job/quotes/month=2024-08-01"
    partition_dir.mkdir(parents=True)
    write_landing_file(
        partition_dir / "batch=-1", "stored_quotes", [quote("08-29", 20, 100_000)] * 2
    )
    job = AlertStream(spark, tmp_path / "job", crosswalk)
    send(job, "stored_quotes", [quote("05-15", 10, 1), quote("08-30", 20, 200_000)])
    assert collect_values(job.result(), "run_date") == [day("08-30")]


def test_alert_backfill_matches_replay_for_all_screens(
    spark, odd_dir, tmp_path, crosswalk
):
    quotes_df = Tables(spark, odd_dir)["stored_quotes"]
    expected = replay(
        PriceHistory(quotes_df).listed(),
        DATES,
        make_df(spark, "alert_history", []),
        EVERY_SCREEN_RULES,
    )
    assert_same_rows(
        AlertStream(spark, tmp_path, crosswalk, EVERY_SCREEN_RULES).backfill(
            quotes_df, "date"
        ),
        expected,
    )


def test_new_day_file_does_not_read_other_dates(spark, odd_dir, tmp_path, send):
    job = DayFileStream(spark, tmp_path / "job")
    send(job, "day_files", read_table(odd_dir, "day_files"))
    attempt = {
        "file_id": -1,
        "exchange": "BSE",
        "file_name": "20240920.csv",
        "segment": 0,
        "http_status": 200,
    }
    with unreadable(tmp_path.glob("job/**/*.parquet")):
        send(
            job,
            "day_files",
            [attempt | {"fetched_at": datetime.now(UTC), "content": day_file("BSE")}],
        )
    assert collect_values(job.result().filter("date = '2024-09-20'"), "symbol") == [
        "ALPHA"
    ]


def test_alert_for_cached_company_does_not_read_site_pages(
    spark, odd_dir, tmp_path, send
):
    site_dir = shutil.copytree(odd_dir, tmp_path / "site")
    job = AlertReportStream(spark, tmp_path / "job", read_site(Tables(spark, site_dir)))
    send(job, "alert_history", read_table(odd_dir, "alert_history"))
    matched_row = job.result().filter("status = 'matched'").first()
    with unreadable(
        [site_dir / "site_pages.parquet", *tmp_path.glob("job/reports/**/*.parquet")]
    ):
        send(
            job,
            "alert_history",
            [
                alert(
                    "09-20",
                    "again",
                    symbol=matched_row.symbol,
                    isin=matched_row["isin"],
                )
            ],
        )
    assert collect_values(job.result().filter("filter = 'again'"), "market_cap") == [
        matched_row.market_cap
    ]
    with rows_written(tmp_path / "job/companies") as written:
        send(
            job,
            "alert_history",
            [alert("09-23", "new", symbol=f"NEW{n % 50}") for n in range(100)],
        )
    assert written == [50]


def test_directory_stream_writes_entries_only_for_new_pages(spark, tmp_path, send):
    def make_page(url):
        return {
            "url": url,
            "html": f"<div id=company_info><ul class=comdetl><li><span>ISIN</span><p>{url}</ul></div>",
        }

    links = [
        {"name": f"company {n}", "url": f"{site}/{n}"}
        for n in range(100)
        for site in "ab"
    ]
    initial_df = make_df(
        spark, "company_directory", [{"name": "company 0", "url": "old"}]
    )
    job = DirectoryStream(
        spark, tmp_path / "job", make_df(spark, "company_links", links), initial_df
    )
    send(job, "site_pages", [make_page(f"b/{n}") for n in range(100)])
    existing_files = [
        *tmp_path.glob("job/added/*/*.parquet"),
        *tmp_path.glob("job/starting/*.parquet"),
    ]
    with rows_written(tmp_path / "job") as written, unreadable(existing_files):
        send(job, "site_pages", [make_page(f"a/{n}") for n in range(50, 100)])
    assert written == [50]
    assert collect_values(job.result(), "url") == sorted(
        ["old", *(f"{'a' if n >= 50 else 'b'}/{n}" for n in range(1, 100))]
    )
