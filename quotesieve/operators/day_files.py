"""Validate download attempts and parse day files into rows of string fields.

Validation runs first and yields a small table without the file content. One attempt per segment of each day is
selected from that table, and only those files are parsed. Parsing runs in the scan tasks, unless there are too many
selected file IDs to broadcast.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.archives import find_fault, read_records
from quotesieve.functions.tasks import column_function, map_rows
from quotesieve.markets import EXCHANGES, Exchange
from quotesieve.operators.joins import filter_by_keys
from quotesieve.schemas import (
    DAY_FILE_FIELDS,
    DAY_FILES_SCHEMA,
    INT,
    LONG,
    STRING,
    record,
)
from quotesieve.session import checkpoint

VALIDATED_ATTEMPTS_SCHEMA = record(
    *(field for field in DAY_FILES_SCHEMA if field.name != "content"), fault=STRING
)
SEGMENT_KEYS = ["exchange", "file_name", "segment"]
_RECORDS_SCHEMA = record(
    file_id=LONG,
    record_no=INT,
    file_name=STRING,
    **dict.fromkeys(DAY_FILE_FIELDS, STRING),
)


def _is_zipped(exchanges: Sequence[Exchange]) -> Column:
    return (
        F.col("exchange")
        .isin([exchange.name for exchange in exchanges if exchange.zipped])
        .alias("zipped")
    )


def add_fault_reason(
    files: DataFrame, exchanges: Sequence[Exchange] = EXCHANGES
) -> DataFrame:
    """Add a ``fault`` column with the reason an attempt is unreadable, or null if it is readable."""
    status = F.col("http_status")
    find_fault_udf = column_function(
        partial(find_fault, fields=DAY_FILE_FIELDS), STRING
    )
    content_fault = find_fault_udf(
        F.when(status == 200, F.col("content")), _is_zipped(exchanges)
    )
    download_fault = F.coalesce(
        F.concat(F.lit("http_"), status), "error", F.lit("no_answer")
    )
    return files.withColumn(
        "fault", F.when(status == 200, content_fault).otherwise(download_fault)
    )


def validate_attempts(
    files: DataFrame, exchanges: Sequence[Exchange] = EXCHANGES
) -> DataFrame:
    """Add ``fault`` to each download attempt and drop its ``content``."""
    return add_fault_reason(files, exchanges).drop("content")


def get_earliest_readable_attempts(
    validated_attempts: DataFrame, *tie_breakers: str
) -> DataFrame:
    """Return the ``file_id`` and ``tie_breakers`` of the earliest readable attempt for each segment of a day."""
    return (
        validated_attempts.filter(F.col("fault").isNull())
        .groupBy(*SEGMENT_KEYS)
        .agg(F.min(F.struct("fetched_at", "file_id", *tie_breakers)).alias("first"))
        .select("first.*")
        .drop("fetched_at")
    )


def get_unreadable_attempts(validated_attempts: DataFrame) -> DataFrame:
    """Return the attempts with a fault. ``made_good`` is true if another attempt for the same segment is readable."""
    validated_attempts = checkpoint(validated_attempts)
    readable_segments = (
        validated_attempts.filter(F.col("fault").isNull())
        .select(*SEGMENT_KEYS, F.lit(True).alias("made_good"))
        .distinct()
    )
    failed_attempts = (
        validated_attempts.filter(F.col("fault").isNotNull())
        .join(readable_segments, SEGMENT_KEYS, "left")
        .fillna({"made_good": False})
    )
    return failed_attempts.select("file_id", *SEGMENT_KEYS, "fault", "made_good")


def parse_day_files(
    files: DataFrame,
    validated_attempts: DataFrame,
    exchanges: Sequence[Exchange] = EXCHANGES,
) -> DataFrame:
    """Parse each segment's earliest readable attempt into one row of strings per record. Empty fields become null."""

    def parse_partition(attempts: Iterator[tuple]) -> Iterator[tuple]:
        for file_id, file_name, content, zipped in attempts:
            for record_no, values in enumerate(
                read_records(content, zipped, DAY_FILE_FIELDS), start=1
            ):
                yield file_id, record_no, file_name, *values

    selected_files = filter_by_keys(
        files, get_earliest_readable_attempts(validated_attempts)
    )
    records = map_rows(
        selected_files.select("file_id", "file_name", "content", _is_zipped(exchanges)),
        parse_partition,
        _RECORDS_SCHEMA,
    )
    return records.withColumns(
        {name: F.nullif(name, F.lit("")) for name in DAY_FILE_FIELDS}
    )
