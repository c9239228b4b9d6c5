"""Streaming jobs that ingest daily files and raw quote records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.functions.dates import day_file_date
from quotesieve.markets import EXCHANGES, Exchange
from quotesieve.operators.day_files import (
    VALIDATED_ATTEMPTS_SCHEMA,
    validate_attempts,
    get_earliest_readable_attempts,
    parse_day_files,
)
from quotesieve.operators.history import collect_distinct_dates
from quotesieve.operators.identifiers import filter_complete_listing_keys
from quotesieve.operators.layouts import normalize
from quotesieve.schemas import (
    DATE,
    DAY_FILES_SCHEMA,
    OHLCV_COLUMNS,
    LISTING_KEYS,
    LONG,
    QUOTES_SCHEMA,
    RAW_QUOTES_SCHEMA,
    TIMESTAMP,
    record,
)
from quotesieve.sources.partitioned import PartitionedTable
from quotesieve.sources.quote_store import QuoteStore
from quotesieve.streaming.job import StreamJob
from quotesieve.streaming.journal import Journal

_VERSIONS_SCHEMA = record(
    *(
        QUOTES_SCHEMA[name]
        for name in (*LISTING_KEYS, "date", "alt_id", *OHLCV_COLUMNS)
    ),
    landed_at=TIMESTAMP,
)
# Default partition for attempts whose file name has no parsable trade date.
_PLACEHOLDER_DATE = date(1970, 1, 1)


class DayFileStream(StreamJob):
    """Loads download attempts for any trade date into the quote store ``<folder>/quotes`` as they arrive.

    The earliest readable attempt for a segment takes precedence even if it arrives last, so each batch rebuilds
    its date partitions from the currently selected attempts.
    """

    input_schema = DAY_FILES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        exchanges: Sequence[Exchange] = EXCHANGES,
    ):
        super().__init__(spark, folder)
        self._exchanges = exchanges
        self._attempts = Journal(
            spark,
            f"{folder}/checked",
            record(*VALIDATED_ATTEMPTS_SCHEMA, date=DATE),
            "date",
        )
        self._unpacked = Journal(
            spark, f"{folder}/unpacked", record(*QUOTES_SCHEMA, file_id=LONG), "date"
        )
        self._store = QuoteStore(spark, f"{folder}/quotes")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn(
            "date", F.coalesce(day_file_date(), F.lit(_PLACEHOLDER_DATE))
        )
        dates = collect_distinct_dates(dated_df)
        self._attempts.record(
            validate_attempts(dated_df, self._exchanges), batch_id, clustered=True
        )
        attempts_df = self._attempts.read(dates)
        records_df = parse_day_files(
            batch_df, attempts_df.filter(F.col("batch") == batch_id), self._exchanges
        )
        self._unpacked.record(
            normalize(records_df, self._exchanges, keep=["file_id"]),
            batch_id,
            clustered=True,
        )

        selected_attempts_df = get_earliest_readable_attempts(attempts_df, "batch")
        quotes_df = self._unpacked.read(dates).join(
            selected_attempts_df, ["file_id", "batch"], "left_semi"
        )
        self._store.replace(
            quotes_df,
            {(exchange.name, day) for exchange in self._exchanges for day in dates},
        )

    def unreadable(self) -> DataFrame:
        """Return the attempts that failed validation, with the reason in ``fault``."""
        return (
            self._attempts.read()
            .filter(F.col("fault").isNotNull())
            .drop("date", "batch")
        )

    def result(self) -> DataFrame:
        return self._store.read()


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    latest_version = F.max(
        F.struct("landed_at", "close", "volume", "open", "high", "low", "alt_id")
    )
    latest_df = versions_df.groupBy(*LISTING_KEYS, "date").agg(
        latest_version.alias("latest"), F.count("*").alias("n_versions")
    )
    return latest_df.select(*LISTING_KEYS, "date", "latest.*", "n_versions")


class QuoteUpsertStream(StreamJob):
    """Upserts raw quotes and corrections, keeping the latest version by ``landed_at`` per listing and date."""

    input_schema = RAW_QUOTES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        exchanges: Sequence[Exchange] = EXCHANGES,
    ):
        super().__init__(spark, folder)
        self._exchanges = exchanges
        self._versions = Journal(spark, f"{folder}/versions", _VERSIONS_SCHEMA, "date")
        self._current = PartitionedTable(
            spark,
            f"{folder}/current",
            record(*_VERSIONS_SCHEMA, n_versions=LONG),
            ["date"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        quotes_df = filter_complete_listing_keys(
            normalize(batch_df, self._exchanges, keep=["landed_at"])
        )
        self._versions.record(quotes_df, batch_id, clustered=True)
        affected_df = self._versions.read(
            collect_distinct_dates(
                batch_df.select(day_file_date().alias("date")).dropna()
            )
        )
        self._current.replace(_get_latest_versions(affected_df))

    def result(self) -> DataFrame:
        return self._current.read()
