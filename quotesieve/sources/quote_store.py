"""The quote store: Parquet partitioned by exchange and date, and sorted by ISIN within each partition."""

from collections.abc import Collection
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotesieve.functions.dates import period_start
from quotesieve.operators.calendar import ExchangeDay, collect_days, filter_by_days
from quotesieve.operators.periods import ROLLUP_SCHEMA, roll_up_by_month
from quotesieve.schemas import DATE, EXCHANGE_DAYS_SCHEMA, QUOTES_SCHEMA, record
from quotesieve.session import create_literal_df
from quotesieve.sources.files import Location, JsonMetadataFile
from quotesieve.sources.partitioned import PartitionedTable


class _State(NamedTuple):
    """Store metadata: the partitions hidden from readers (``expired``, or ``void`` if emptied or partially loaded) and
    the months whose rollups are up to date (``totalled``)."""

    expired: frozenset[ExchangeDay]
    void: frozenset[ExchangeDay]
    totalled: frozenset[date]

    def changing(
        self, days: Collection[ExchangeDay], **fields: frozenset[ExchangeDay]
    ) -> "_State":
        """Return a copy with ``fields`` replaced and the monthly rollups covering ``days`` invalidated."""
        return self._replace(
            totalled=self.totalled - {period_start(day, "month") for _, day in days},
            **fields,
        )


class QuoteStore:
    """Quotes that are added, replaced and expired in whole-day partitions. A missing root folder is an empty store.

    A metadata file hides a load's partitions until all are written. Otherwise, an interrupted load could leave a gap
    before the latest date that no incremental update would fill. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType = QUOTES_SCHEMA
    ):
        self.spark = spark
        self._table = PartitionedTable(
            spark, root, schema, EXCHANGE_DAYS_SCHEMA.names, order=["isin"]
        )
        self._totals = PartitionedTable(
            spark, f"{root}/_totals", record(*ROLLUP_SCHEMA, period=DATE), ["period"]
        )
        self._note = JsonMetadataFile(Location(spark, root) / "_notes")
        self._added_in_this_run: set[ExchangeDay] = set()

    def days(self) -> set[ExchangeDay]:
        """Return the days that have rows, based on the partition folder names."""
        expired, void, _ = self._state()
        return set(self._table.partitions()) - expired - void

    def days_table(self) -> DataFrame:
        """Return the stored days as a DataFrame of ``(exchange, date)``."""
        return create_literal_df(self.spark, sorted(self.days()), EXCHANGE_DAYS_SCHEMA)

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read all stored quotes, or only those in ``months``, given as month start dates.

        Only the selected partitions' files are listed, so the listing cost doesn't grow with the number of expired days.
        """
        expired, void, _ = self._state()
        hidden_days = expired | void

        def should_read(day: ExchangeDay) -> bool:
            return day not in hidden_days and (
                months is None or period_start(day[1], "month") in months
            )

        return self._table.read_partitions(should_read)

    def month_totals(self, months: Collection[date]) -> DataFrame:
        """Return the monthly rollups for the given month start dates, recomputing only the stale ones."""
        state = self._state()
        if stale_months := set(months) - state.totalled:
            rollups = roll_up_by_month(self.read(stale_months)).withColumn(
                "period", F.trunc("date", "month")
            )
            self._totals.replace(rollups, covering={(month,) for month in stale_months})
            self._save(state._replace(totalled=state.totalled | stale_months))
        return self._totals.read(months).drop("period")

    def add(
        self, quotes: DataFrame, days: Collection[ExchangeDay] | None = None
    ) -> set[ExchangeDay]:
        """Insert the quotes for ``days`` (default: all days in ``quotes``), skipping days that are already stored.

        Expired and emptied days are treated as missing. Returns the days that were added, excluding
        any without rows.
        """
        new_days = set(collect_days(quotes) if days is None else days) - self.days()
        if not new_days:
            return new_days
        state = self._state()
        self._save(
            state._replace(expired=state.expired - new_days, void=state.void | new_days)
        )
        added_days = self.replace(quotes, new_days) & self.days()
        self._added_in_this_run |= added_days
        return added_days

    def replace(
        self, quotes: DataFrame, days: Collection[ExchangeDay] | None = None
    ) -> set[ExchangeDay]:
        """Overwrite the partitions for ``days`` (default: all days in ``quotes``) and return those days."""
        days = collect_days(quotes) if days is None else set(days)
        state = self._state().changing(days)
        self._save(state)
        emptied_days = self._table.replace(filter_by_days(quotes, days), covering=days)
        self._save(
            state._replace(
                expired=state.expired - days, void=state.void - days | emptied_days
            )
        )
        return days

    def expire(self, today: date, weeks: int) -> set[ExchangeDay]:
        """Expire the stored days more than ``weeks`` before ``today`` and return them.

        ``weeks=0`` disables expiry. Later loads aren't affected. A partition is physically deleted only if this run
        added it. Partitions from earlier runs are soft-deleted: hidden from reads and listed by ``expired_folders``.
        """
        if weeks < 0:
            raise ValueError(f"weeks must not be negative: {weeks}")
        to_expire = {
            (exchange, day)
            for exchange, day in self.days()
            if weeks and day < today - timedelta(weeks=weeks)
        }
        if to_expire:
            state = self._state()
            partitions = self._table.partitions()
            to_delete = to_expire & self._added_in_this_run
            expired = state.expired & partitions.keys() | to_expire - to_delete
            void = state.void & partitions.keys() | to_delete
            self._save(state.changing(to_expire, expired=expired, void=void))
            for day in to_delete:
                partitions[day].remove()
        return to_expire

    def expired_folders(self) -> list[Location]:
        """Return the expired partition folders that still exist in storage."""
        expired = self._state().expired
        return [
            folder for day, folder in self._table.partitions().items() if day in expired
        ]

    def restore(self, start_date: date) -> set[ExchangeDay]:
        """Restore and return the expired days on or after ``start_date`` whose partitions still exist."""
        state = self._state()
        days = {
            (exchange, day)
            for exchange, day in state.expired & self._table.partitions().keys()
            if day >= start_date
        }
        self._save(state.changing(days, expired=state.expired - days))
        return days

    def _state(self) -> _State:
        metadata = self._note.read()
        expired, void = (
            frozenset(
                (exchange, date.fromisoformat(day))
                for exchange, day in metadata.get(name, ())
            )
            for name in ("expired", "void")
        )
        return _State(
            expired,
            void,
            frozenset(map(date.fromisoformat, metadata.get("totalled", ()))),
        )

    def _save(self, state: _State) -> None:
        self._note.write(
            {name: sorted(values) for name, values in state._asdict().items()}
        )
