"""Report on a previously saved or edited watchlist without rerunning the screens."""

from pyspark.sql import DataFrame

from quotesieve.operators.fundamentals import (
    NO_MATCH_TEXT,
    build_report,
    limit_watchlist,
)
from quotesieve.operators.resolution import SiteSnapshot
from quotesieve.plans.fetching import Crawl, fresh_report
from quotesieve.sources.alert_history import read_watchlist
from quotesieve.sources.reports import LATEST, write_report


def write_watchlist_report(
    watchlist_path: str,
    site: SiteSnapshot,
    root: str,
    n_rows: int | None = None,
    no_match_text: str = NO_MATCH_TEXT,
    crawl: Crawl | None = None,
) -> DataFrame:
    """Overwrite the ``latest`` report under ``root`` from the watchlist, or from its first ``n_rows`` for a trial run.

    If ``crawl`` is given, the report's pages are refetched.
    """
    watchlist = read_watchlist(site.pages.sparkSession, watchlist_path)
    if n_rows is not None:
        watchlist = limit_watchlist(watchlist, n_rows)
    report = (
        fresh_report(crawl, watchlist, site) if crawl else build_report(watchlist, site)
    )
    return write_report(report, root, LATEST, no_match_text)
