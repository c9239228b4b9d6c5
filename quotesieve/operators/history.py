"""Price history of stored quotes with repaired identifiers, used as the input to every screen and study."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.operators.identifiers import (
    Crosswalk,
    is_new_layout,
    filter_complete_listing_keys,
)

_RECENT_WINDOW = timedelta(weeks=1)


def _count_new_layout_rows(stored: DataFrame) -> dict[date, int]:
    """Count new-layout BSE rows per stored date. Safe to collect, as there is only one row per date."""
    return dict(stored.groupBy("date").agg(F.count_if(is_new_layout())).collect())


def collect_distinct_dates(df: DataFrame, column: str = "date") -> list[date]:
    """Return a column's distinct dates in ascending order. Safe to collect, as there is only one row per date."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


class PriceHistory:
    """Stored quotes up to an as-of date, with identifiers mapped by the crosswalk of the latest stored BSE day.

    The constructor eagerly runs a small aggregation so that later query plans can use date literals. With ``as_of``,
    it normally scans only the most recent days; otherwise it scans only new-layout BSE rows.

    ``day`` is the effective date: the earlier of ``as_of`` and the latest stored date, or None without ``as_of``.
    """

    def __init__(self, stored: DataFrame, as_of: date | None = None):
        self.stored, self.day, counts = stored, None, {}
        if as_of:
            counts = _count_new_layout_rows(
                stored.filter(F.col("date") >= as_of - _RECENT_WINDOW)
            )
            latest_date = (
                max(counts) if counts else stored.agg(F.max("date")).first()[0]
            )
            self.stored = stored.filter(F.col("date") <= as_of)
            self.day = min(as_of, latest_date or as_of)
        if not any(counts.values()):
            counts = _count_new_layout_rows(stored.filter(is_new_layout()))
        crosswalk_day = max(filter(counts.get, counts), default=None)
        self.crosswalk = Crosswalk.of_day(
            stored, crosswalk_day, counts.get(crosswalk_day, 0)
        )

    def repaired(self) -> DataFrame:
        """Return all rows with their current identifiers."""
        return self.crosswalk.repair(self.stored)

    def listed(self) -> DataFrame:
        """Return the repaired rows that have a complete listing key."""
        return filter_complete_listing_keys(self.repaired())
