"""The command line: ``python -m quotesieve COMMAND --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quotesieve.operators import backtest
from quotesieve.operators.calendar import plan_downloads
from quotesieve.operators.history import PriceHistory, collect_distinct_dates
from quotesieve.operators.identifiers import Crosswalk
from quotesieve.operators.reconciliation import reconcile_alerts
from quotesieve.plans import daily, directory, fetching, ingest, reporting, screening
from quotesieve.queries.catalog import discover_queries
from quotesieve.session import build_session, checkpoint, write_table
from quotesieve.settings import DEFAULT_SETTINGS, parse_settings
from quotesieve.sources.directory_json import write_directory_json
from quotesieve.sources.landing import read_landed_files, read_csv_store
from quotesieve.sources.quote_index import QuoteIndex
from quotesieve.sources.site import read_rules
from quotesieve.sources.tables import Tables
from quotesieve.sources.workspace import Workspace
from quotesieve.streaming.downloads import DownloadRetryStream, DownloadSessionStream
from quotesieve.streaming.enrichment import AlertReportStream, DirectoryStream
from quotesieve.streaming.quotes import DayFileStream, QuoteUpsertStream
from quotesieve.streaming.screening import (
    AlertStream,
    PeriodTotalStream,
    TrailingHighStream,
)
from quotesieve.streaming.silence import InactiveListingStream

_STREAM_NAMES = (
    "day-files",
    "upserts",
    "totals",
    "highs",
    "alerts",
    "reports",
    "directory",
)
_MONITORING_STREAMS = ("silences", "outages", "retries")


class Commands:
    """One method per command. Its docstring is the command's help."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        self.settings = (
            parse_settings(args.settings.read_text())
            if args.settings
            else DEFAULT_SETTINGS
        )
        self.tables = Tables(spark, args.input)
        self.workspace = Workspace(spark, args.output)

    @cached_property
    def _started(self) -> Workspace:
        """The workspace for commands that use the price store or the alert history."""
        self.workspace.take_over(self.tables)
        return self.workspace

    def _lines(self) -> DataFrame:
        if self.args.source == "raw_quotes":
            return self.tables["raw_quotes"]
        if self.args.source == "day_files":
            files = self.workspace.downloads(self.tables).day_files()
        else:
            files = read_landed_files(self.spark.read, self.args.source)
        return ingest.read_day_files(
            files, self.workspace.path("attempts/manual"), self.settings.exchanges
        )

    def _crawl(self) -> fetching.Crawl:
        source = self.settings.answer_source(self.tables, "site_answers")
        return fetching.Crawl(self.workspace.pages(self.tables), source)

    def daily(self) -> None:
        """Update the price store, save the day's watchlist and write its report."""
        args = self.args
        daily.run_daily(
            self.spark, args.today, args.input, args.output, self.settings, args.online
        )

    def download(self) -> None:
        """Download the day files that the store lacks, for daily or backfill to load."""
        present = self._started.quotes.days_table()
        holidays = self.tables.or_empty("exchange_holidays")
        plan = plan_downloads(
            present, holidays, self.args.today, self.args.weeks, self.settings.exchanges
        )
        log = self.workspace.downloads(self.tables)
        source = self.settings.answer_source(self.tables, "file_answers")
        fetching.download_day_files(
            plan.filter(plan["mode"] == self.args.mode),
            log,
            source,
            self.settings.exchanges,
        )

    def backfill(self) -> None:
        """Fill the store's gaps in the last weeks, since a date, or by default in the past two years."""
        args = self.args
        exchanges = self.settings.exchanges
        sources = (
            self._started.quotes,
            self._lines(),
            self.tables.or_empty("exchange_holidays"),
        )
        if args.first is not None:
            ingest.load_range(*sources, args.first, args.today, exchanges)
        elif args.weeks is not None:
            ingest.backfill_recent_weeks(*sources, args.today, args.weeks, exchanges)
        else:
            ingest.run_initial_load(*sources, args.today, exchanges)

    def reload(self) -> None:
        """Replace stored days by corrected ones."""
        ingest.reload_days(self._started.quotes, self._lines(), self.settings.exchanges)

    def import_store(self) -> None:
        """Add the days of a store that was kept as one CSV file per exchange and day."""
        self._started.quotes.add(
            checkpoint(read_csv_store(self.spark, self.args.folder))
        )

    def expire(self) -> None:
        """Take old days out of the store, and print the folders that can now be deleted."""
        store = self._started.quotes
        store.expire(self.args.today, self.settings.retention_weeks)
        for folder in store.expired_folders():
            print(folder)

    def restore(self) -> None:
        """Bring back the expired days since a date, as far as their folders are still there."""
        self._started.quotes.restore(self.args.first)

    def watchlist(self) -> None:
        """Screen the store and save the day's watchlist."""
        screening.run_watchlist(
            self._started.quotes,
            self.args.today,
            self._started.alerts,
            self.settings.watchlist,
        )

    def replay(self) -> None:
        """Rebuild the watchlists of all days since a date."""
        quotes = self._started.quotes.read()
        alerts = self._started.alerts
        screening.replay_watchlists(
            quotes, self.args.first, self.args.today, alerts, self.settings.watchlist
        )

    def reconcile(self) -> None:
        """Compare the watchlists since a date with a replay of them, without changing any."""
        quotes = self._started.quotes.read()
        alerts = self._started.alerts.read()
        sides = screening.dry_run_replay(
            quotes, self.args.first, self.args.today, alerts, self.settings.watchlist
        )
        write_table(
            reconcile_alerts(*sides), self.workspace.path("reconciled")
        ).groupBy("status").count().show()

    def backtest(self) -> None:
        """Follow the hits of the watchlist's screens through the stored history, beside the market."""
        history = PriceHistory(self._started.quotes.read())
        screens = self.settings.watchlist.screens
        days = backtest.backtest(
            history.listed(),
            collect_distinct_dates(history.stored),
            screens,
            self.args.days,
        )
        backtest.summarize(write_table(days, self.workspace.path("backtest"))).orderBy(
            "portfolio"
        ).show()

    def index_quotes(self) -> None:
        """Copy the repaired store into the layout that lookup reads."""
        QuoteIndex.write(
            PriceHistory(self._started.quotes.read()).repaired(),
            self.workspace.path("quote-index"),
        )

    def lookup(self) -> None:
        """Write the quotes of some securities, as of the last index-quotes, and show the latest."""
        args = self.args
        index = QuoteIndex(self.spark, self.workspace.path("quote-index"))
        found = index.lookup(args.identifiers, args.symbols, since=args.since)
        write_table(found, self.workspace.path("lookup")).orderBy(
            "date", ascending=False
        ).show()

    def report(self) -> None:
        """Write the report named latest on a saved or hand-edited watchlist."""
        args, settings = self.args, self.settings
        site = self.workspace.site(
            self.tables,
            settings.index_url,
            args.rules and read_rules(self.spark, args.rules),
        )
        watchlist = args.watchlist or self.tables.path("saved_watchlist")
        crawl = self._crawl() if args.online else None
        reporting.write_watchlist_report(
            watchlist, site, args.output, args.rows, settings.no_match_text, crawl
        )

    def refresh_directory(self) -> None:
        """Add unseen companies to the directory."""
        args = self.args
        tables = self.tables
        index_url = self.settings.index_url
        saved = self.workspace.directory
        known = self.workspace.current_directory(tables)
        work_folder = self.workspace.path(f"refreshes/{args.name}")
        cache = self.workspace.pages(tables)
        if args.crawl and args.online:
            fetching.recrawl_directory(
                self._crawl(), saved, known, work_folder, index_url, follow_links=True
            )
        elif args.crawl:
            directory.crawl_directory(
                saved, cache.read(), work_folder, index_url, known
            )
        else:
            if args.online:
                fetching.fetch_company_pages(
                    self._crawl(), tables["company_links"], known
                )
            directory.refresh_directory(
                saved, tables["company_links"], cache.read(), work_folder, known
            )

    def refresh_pages(self) -> None:
        """Fetch again the cached pages that are old or have no content."""
        max_age = None if self.args.days is None else timedelta(days=self.args.days)
        fetching.refresh_pages(self._crawl(), datetime.now(UTC), max_age).groupBy(
            "action"
        ).count().show()

    def export_directory(self) -> None:
        """Write the directory to directory.csv in the output folder, or as JSON lines to directory.json."""
        current = self.workspace.current_directory(self.tables)
        if self.args.json:
            write_directory_json(current, self.workspace.path("directory.json"))
        else:
            directory.export_directory(current, self.workspace.path("directory.csv"))

    def import_directory(self) -> None:
        """Make CSV or JSON lines the current directory. Lines of JSON that are no entries go to quarantined-lines."""
        place = (self.spark, self.args.path, self.workspace.directory)
        if self.args.json:
            directory.import_directory_json(
                *place, self.workspace.path("quarantined-lines")
            )
        else:
            directory.import_directory(*place)

    def stream(self) -> None:
        """Run a streaming job on the Parquet files that arrive in a landing folder."""
        args = self.args
        tables = self.tables
        settings = self.settings
        place = (self.spark, self.workspace.path(f"streams/{args.name}"))
        waits = settings.streams
        of_downloads = (waits.download_lateness, settings.exchanges)

        def crosswalk() -> Crosswalk:
            return PriceHistory(tables["stored_quotes"]).crosswalk

        jobs = {
            "day-files": lambda: DayFileStream(*place, settings.exchanges),
            "upserts": lambda: QuoteUpsertStream(*place, settings.exchanges),
            "totals": lambda: PeriodTotalStream(*place, crosswalk()),
            "highs": lambda: TrailingHighStream(*place, crosswalk()),
            "alerts": lambda: AlertStream(*place, crosswalk(), settings.watchlist),
            "reports": lambda: AlertReportStream(
                *place, self.workspace.site(tables, settings.index_url)
            ),
            "directory": lambda: DirectoryStream(
                *place, tables["company_links"], tables.or_empty("company_directory")
            ),
            "silences": lambda: InactiveListingStream(
                *place, crosswalk(), waits.silence_days, waits.quote_lateness_days
            ),
            "outages": lambda: DownloadSessionStream(
                *place, waits.spell_gap, *of_downloads
            ),
            "retries": lambda: DownloadRetryStream(
                *place, waits.retry_deadline, *of_downloads
            ),
        }
        job = jobs[args.name]()
        job.run(args.landing, args.max_files, args.interval)
        if args.finish and args.name in _MONITORING_STREAMS:
            job.finish()

    def query(self) -> None:
        """Run a ready-made query on the input folder and write its result to queries/NAME in the output folder."""
        name = self.args.name
        write_table(
            discover_queries()[name](self.spark, self.args.input),
            self.workspace.path(f"queries/{name}"),
        ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotesieve", description="Equity screening on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable, dated: bool = False) -> argparse.ArgumentParser:
        purpose = inspect.getdoc(method)
        options = commands.add_parser(
            method.__name__.replace("_", "-"), help=purpose, description=purpose
        )
        options.set_defaults(method=method)
        options.add_argument("--input", required=True, help="folder of input tables")
        options.add_argument(
            "--output",
            required=True,
            help="folder for the store, alerts, directory and reports",
        )
        options.add_argument("--settings", type=Path, help="TOML file of settings")
        options.add_argument(
            "--master", help="Spark master, unless spark-submit chooses it"
        )
        if dated:
            options.add_argument(
                "--today",
                type=date.fromisoformat,
                default=date.today(),
                help="as yyyy-mm-dd",
            )
        return options

    source = {
        "default": "raw_quotes",
        "help": "raw_quotes (the default), day_files, or a folder of day files",
    }
    online = {
        "action": "store_true",
        "help": "first fetch the files and pages that are needed",
    }

    command(Commands.daily, dated=True).add_argument("--online", **online)

    options = command(Commands.download, dated=True)
    options.add_argument(
        "--mode", choices=("update", "last_weeks", "two_years"), default="update"
    )
    options.add_argument(
        "--weeks", type=int, default=8, help="how far last_weeks reaches back"
    )

    options = command(Commands.backfill, dated=True)
    options.add_argument("--source", **source)
    reach = options.add_mutually_exclusive_group()
    reach.add_argument("--weeks", type=int)
    reach.add_argument("--first", type=date.fromisoformat)

    command(Commands.reload).add_argument("--source", **source)
    command(Commands.import_store).add_argument(
        "folder", help="holds <exchange>/<yyyyMMdd>.csv"
    )
    command(Commands.expire, dated=True)
    command(Commands.restore).add_argument(
        "--first", type=date.fromisoformat, required=True
    )
    command(Commands.watchlist, dated=True)
    command(Commands.replay, dated=True).add_argument(
        "--first", type=date.fromisoformat, required=True
    )
    command(Commands.reconcile, dated=True).add_argument(
        "--first", type=date.fromisoformat, required=True
    )
    command(Commands.backtest).add_argument(
        "--days", type=int, default=backtest.HOLDING_DAYS, help="holding time"
    )
    command(Commands.index_quotes)

    options = command(Commands.lookup)
    options.add_argument(
        "--identifiers", nargs="+", default=(), help="ISINs or exchange codes"
    )
    options.add_argument("--symbols", nargs="+", default=())
    options.add_argument("--since", type=date.fromisoformat)

    options = command(Commands.report)
    options.add_argument(
        "--watchlist", help="CSV or Parquet; by default the input table saved_watchlist"
    )
    options.add_argument(
        "--rules", help="CSV or Parquet; by default the input table page_selectors"
    )
    options.add_argument(
        "--rows", type=int, help="report on so many rows only, as a trial"
    )
    options.add_argument("--online", **online)

    options = command(Commands.refresh_directory)
    options.add_argument(
        "--crawl", action="store_true", help="take the links from the index pages"
    )
    options.add_argument("--online", **online)
    options.add_argument(
        "--name",
        default=uuid.uuid4().hex,
        help="give the same name again to resume after a stop",
    )

    command(Commands.refresh_pages).add_argument(
        "--days", type=float, help="the greatest age that a page may have"
    )

    as_json = {"action": "store_true", "help": "JSON lines instead of CSV"}
    command(Commands.export_directory).add_argument("--json", **as_json)
    options = command(Commands.import_directory)
    options.add_argument("path")
    options.add_argument("--json", **as_json)

    options = command(Commands.stream)
    options.add_argument("name", choices=_STREAM_NAMES + _MONITORING_STREAMS)
    options.add_argument("--landing", required=True)
    options.add_argument("--max-files", type=int, help="files per batch")
    options.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the job ends when it has caught up",
    )
    options.add_argument(
        "--finish",
        action="store_true",
        help="then settle what waits, as if no more rows came",
    )

    command(Commands.query).add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotesieve").setLevel(logging.INFO)
    args.method(Commands(build_session(args.master), args))
