"""The output folder, where jobs persist state between runs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quotesieve.operators.extraction import ExtractionRules
from quotesieve.operators.resolution import SiteSnapshot
from quotesieve.sources.alert_history import AlertHistory
from quotesieve.sources.directory import open_directory
from quotesieve.sources.downloads import DownloadLog, PageCache
from quotesieve.sources.files import Location
from quotesieve.sources.quote_store import QuoteStore
from quotesieve.sources.site import read_site
from quotesieve.sources.tables import Tables


class Workspace:
    """Access to the quote store, alert history, company directory, downloads and other outputs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root)
        self.quotes = QuoteStore(spark, self.path("quotes"))
        self.alerts = AlertHistory(spark, self.path("alerts"))
        self.directory = open_directory(spark, self.path("directory"))
        self._taken_over = Location(spark, self.path("_TAKEN_OVER"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def take_over(self, tables: Tables) -> None:
        """Bootstrap the quote store and alert history from the ``stored_quotes`` and ``alert_history`` input tables.

        Runs only once. Afterwards the workspace is the source of truth and those two input tables are ignored.
        """
        if not self._taken_over.exists():
            self.quotes.add(tables.or_empty("stored_quotes"))
            self.alerts.save(tables.or_empty("alert_history"))
            self._taken_over.write_text()

    def current_directory(self, tables: Tables) -> DataFrame:
        """Return the workspace's latest company directory, falling back to the input table if none has been saved."""
        return (
            self.directory.read()
            if self.directory.version() >= 0
            else tables.or_empty("company_directory")
        )

    def downloads(self, tables: Tables) -> DownloadLog:
        """Return the download log: the input folder's day files followed by those downloaded to this workspace."""
        return DownloadLog(
            tables.spark, self.path("downloads"), _given(tables, "day_files")
        )

    def pages(self, tables: Tables) -> PageCache:
        """Return the page cache, in which pages fetched to this workspace override those in the input folder."""
        return PageCache(_given(tables, "site_pages"), self.path("pages"))

    def site(
        self, tables: Tables, index_url: str, rules: ExtractionRules | None = None
    ) -> SiteSnapshot:
        """Return the input folder's site snapshot, updated with the current pages and directory."""
        snapshot = read_site(tables, index_url, rules, self.pages(tables).read())
        return replace(snapshot, directory=self.current_directory(tables))


def _given(tables: Tables, name: str) -> DataFrame:
    return tables.for_parsing(name) if name in tables else tables.or_empty(name)
