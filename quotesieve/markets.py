"""Configuration for the exchanges and the finance site. Jobs use these values as default arguments."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Exchange:
    """An exchange's daily file location and the series filters that select its equity rows.

    ``url_template`` has a ``{day}`` placeholder for the trade date as yyyyMMdd. If ``only_series`` is set, only
    those series are equities; otherwise every row is an equity unless its series is in ``except_series``.
    """

    name: str
    url_template: str
    zipped: bool = False
    only_series: tuple[str, ...] = ()
    except_series: tuple[str, ...] = ()


NSE = Exchange(
    "NSE", "https://files.example/nse/{day}.csv.zip", zipped=True, only_series=("EQ",)
)
BSE = Exchange(
    "BSE", "https://files.example/bse/{day}.csv", except_series=("E", "F", "G", "MT")
)
EXCHANGES = (NSE, BSE)

# Shared by all instruments that have no ISIN, so it cannot be used as an identifier.
PLACEHOLDER_ISIN = "ZZ0000000000"

# Initial backfill window for an empty store, and the retention period for its history.
FIRST_LOAD_MONTHS = 24
RETENTION_WEEKS = 80

# URL of the site's alphabetical company index. Searches are restricted to pages under this prefix.
INDEX_URL = "https://www.tickerfolio.example/market/sharequotes/"
