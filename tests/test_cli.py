"""Tests for the CLI and settings file parsing."""

import re
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from quotesieve.cli import main
from quotesieve.operators.watchlist import BY_LISTING_RULES
from quotesieve.queries.catalog import discover_queries
from quotesieve.settings import DEFAULT_SETTINGS, parse_settings
from quotesieve.sources.tables import Tables
from quotesieve.sources.workspace import Workspace
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_values,
    day,
    day_file,
    quote,
    read_table,
    run_sql,
    write_tables,
)

SETTINGS = """
retention_weeks = 26

[exchanges.NSE]
only_series = ["EQ", "BE"]

[watchlist]
screens = ["monthly_surge"]
excluded_prefixes = []

[screens.monthly_surge]
ratio = 1.5
floor = 0

[streams]
silence_days = 7
spell_gap = 0.5
"""


def test_settings_override_only_specified_keys():
    assert parse_settings("") == DEFAULT_SETTINGS
    assert (
        parse_settings('watchlist.preset = "by_listing"').watchlist == BY_LISTING_RULES
    )
    settings = parse_settings(SETTINGS)
    (screen,) = settings.watchlist.screens
    assert (screen.ratio, screen.floor, screen.rising_close) == (
        Decimal("1.5"),
        0,
        True,
    )
    assert [exchange.only_series for exchange in settings.exchanges] == [
        ("EQ", "BE"),
        (),
    ]
    assert (settings.streams.silence_days, settings.streams.spell_gap) == (
        7,
        timedelta(seconds=30),
    )
    assert (
        settings.watchlist.excluded_prefixes,
        settings.watchlist.excluded_suffixes,
    ) == ((), ("ETF",))


@pytest.mark.parametrize(
    "text",
    [
        "retention = 1",
        "screens.nope.ratio = 2",
        'watchlist.screens = ["nope"]',
        "exchanges.NSE.x = 1",
    ],
)
def test_unknown_setting_is_rejected(text):
    with pytest.raises(ValueError, match="unknown name"):
        parse_settings(text)


def test_cli_maintains_and_screens_quote_store(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path / "in",
        stored_quotes=[quote("01-02"), quote("08-30", 10, 100, symbol="ADANIX")],
    )
    (tmp_path / "settings.toml").write_text(SETTINGS)
    (tmp_path / "files/bse").mkdir(parents=True)

    def run_cli(*args):
        main(
            [
                *args,
                f"--input={input_dir}",
                f"--output={tmp_path}/out",
                f"--settings={tmp_path}/settings.toml",
            ]
        )

    (tmp_path / "files/bse/20240902.csv").write_bytes(day_file("NSE", "TYPO"))
    run_cli("backfill", "--weeks=1", "--today=2024-09-03", f"--source={tmp_path}/files")
    (tmp_path / "files/bse/20240902.csv").write_bytes(day_file("NSE", "ADANIX"))
    run_cli("reload", f"--source={tmp_path}/files")
    run_cli("expire", "--today=2024-09-03")
    assert (
        capsys.readouterr().out
        == f"{tmp_path}/out/quotes/exchange=NSE/date=2024-01-02\n"
    )

    workspace = Workspace(spark, tmp_path / "out")
    for args in (["watchlist"], ["replay", "--first=2024-08-30"]):
        run_cli(*args, "--today=2024-09-03")
        assert collect_values(workspace.alerts.read(), "symbol", "run_date") == [
            ("ADANIX", day("09-02"))
        ]

    run_cli("reconcile", "--first=2024-08-30", "--today=2024-09-03")
    assert collect_values(
        spark.read.parquet(workspace.path("reconciled")), "status"
    ) == ["same"]
    run_cli("backtest", "--days=5")
    assert collect_values(spark.read.parquet(workspace.path("backtest")), "wealth") == [
        1,
        1,
        1,
        2,
    ]
    run_cli("index-quotes")
    run_cli("lookup", "--symbols", "ADANIX", "OTHER", "--since=2024-09-01")
    assert collect_values(spark.read.parquet(workspace.path("lookup")), "close") == [20]


def test_cli_imports_csv_store_with_mixed_schemas(spark, tmp_path):
    (tmp_path / "old/bse").mkdir(parents=True)
    (tmp_path / "old/companies.csv").write_text("name,url\nAlpha,alpha\n")
    (tmp_path / "old/bse/20240603.csv").write_text(
        "isin,symbol,group,OPEN,high,low,close,volume\n1,A  ,B,7,7,7,7,5\n"
    )
    (tmp_path / "old/bse/20240830.csv").write_text(
        "symbol,isin,alt_id,open,high,low,close,volume\nA,ZZ1,1,,,,,5.0\n"
    )
    main(
        [
            "import-store",
            f"{tmp_path}/old",
            f"--input={tmp_path}/in",
            f"--output={tmp_path}/out",
        ]
    )
    expected = [
        quote("06-03", 7, 5, exchange="BSE", symbol="A  ", isin="1", alt_id=None),
        quote("08-30", None, 5, exchange="BSE", symbol="A"),
    ]
    assert_same_rows(Workspace(spark, tmp_path / "out").quotes.read(), expected)


def test_cli_round_trips_directory_and_builds_report(spark, odd_dir, tmp_path):
    def run_cli(*args):
        main([*args, f"--input={odd_dir}", f"--output={tmp_path}"])

    run_cli("refresh-directory")
    run_cli("export-directory")
    run_cli("import-directory", f"{tmp_path}/directory.csv")
    run_cli("export-directory", "--json")
    run_cli("import-directory", f"{tmp_path}/directory.json", "--json")
    columns = ("name", "url", "isin")
    expected = collect_values(
        brute_force.SiteQueries(odd_dir).refresh_directory(), *columns
    )
    assert (
        collect_values(Workspace(spark, tmp_path).directory.read(), *columns)
        == expected
    )
    run_cli("report", "--rows=4")
    assert spark.read.parquet(f"{tmp_path}/latest/typed").count() == 4


def test_cli_fetches_and_refreshes_pages(spark, odd_dir, tmp_path):
    (tmp_path / "settings.toml").write_text("recorded_answers = true")

    def run_cli(*args):
        main(
            [
                *args,
                f"--input={odd_dir}",
                f"--output={tmp_path}/out",
                f"--settings={tmp_path}/settings.toml",
            ]
        )

    run_cli("report", "--online")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/latest/typed"),
        brute_force.SiteQueries(odd_dir).fresh_report(),
    )
    run_cli("refresh-pages", "--days=14")
    cache = Workspace(spark, tmp_path / "out").pages(Tables(spark, odd_dir))
    expected = brute_force.SiteQueries(odd_dir).pages_after_fetching(
        collect_values(read_table(odd_dir, "site_pages"), "url")
    )
    assert sorted(collect_values(cache.read(), "url", "html")) == sorted(
        expected.items()
    )


def test_cli_runs_queries_and_streams(spark, odd_dir, tmp_path):
    main(["query", "prefer_exchange", f"--input={odd_dir}", f"--output={tmp_path}"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/queries/prefer_exchange"),
        run_sql(odd_dir, "prefer_exchange"),
    )

    landing_dir = write_tables(tmp_path / "landing", stored_quotes=[quote("08-30")])
    main(
        [
            "stream",
            "totals",
            f"--landing={landing_dir}",
            f"--input={odd_dir}",
            f"--output={tmp_path}",
        ]
    )
    totals_df = spark.read.parquet(f"{tmp_path}/streams/totals/totals")
    assert collect_values(totals_df, "unit", "value") == [
        ("month", 1000),
        ("quarter", 1000),
    ]

    landing_dir = write_tables(
        tmp_path / "attempts", day_files=read_table(odd_dir, "day_files")
    )
    main(
        [
            "stream",
            "outages",
            f"--landing={landing_dir}",
            "--finish",
            f"--input={odd_dir}",
            f"--output={tmp_path}",
        ]
    )
    outages_df = spark.read.parquet(f"{tmp_path}/streams/outages/settled")
    assert_same_rows(
        outages_df, brute_force.LoadQueries(odd_dir).stream_download_outages()
    )


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "docs/queries.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented) == sorted(discover_queries())
