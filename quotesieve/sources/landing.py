"""Readers for landing folders that hold one file per exchange and day.

The layout is ``<folder>/<exchange>/<yyyyMMdd>.csv``, with ``.zip`` appended for archives and ``-<segment>`` after
the date if a day is split across several files.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quotesieve.functions.archives import read_records
from quotesieve.functions.dates import date_parts, day_file_date
from quotesieve.functions.numbers import parse_price, parse_volume
from quotesieve.functions.tasks import map_rows
from quotesieve.schemas import (
    BINARY,
    OHLCV_COLUMNS,
    LONG,
    QUOTES_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)

_BINARY_FILE_SCHEMA = record(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)
_PATH_PATTERN = r"(?i)/([^/]+)/([^/]+?)(?:-([0-9]{1,18}))?\.csv(?:\.zip)?\z"


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read landed files as successful download attempts. Pass ``spark.read``, or ``spark.readStream`` to stream them."""
    exchange, day, segment = (
        F.regexp_extract("path", _PATH_PATTERN, group) for group in (1, 2, 3)
    )
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(folder)
    )
    return files.filter(F.col("path").rlike(_PATH_PATTERN)).select(
        F.xxhash64("path").alias("file_id"),
        F.upper(exchange).alias("exchange"),
        F.concat(day, F.lit(".csv")).alias("file_name"),
        F.coalesce(segment.try_cast("bigint"), F.lit(0)).alias("segment"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.lit(None).cast("string").alias("error"),
        "content",
    )


def read_csv_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read quotes from a CSV-based store whose headers use the quotes schema's column names.

    Each file is parsed using its own header, because older files have different columns and no ``alt_id``.
    """
    identifiers = ("symbol", "isin", "alt_id")
    fields = (*identifiers, *OHLCV_COLUMNS)

    def parse_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for exchange, day, content in files:
            yield from (
                (exchange, day, *values)
                for values in read_records(content, False, fields)
            )

    files = read_landed_files(spark.read, folder).select(
        "exchange", day_file_date().alias("date"), "content"
    )
    schema = record(
        QUOTES_SCHEMA["exchange"],
        QUOTES_SCHEMA["date"],
        **dict.fromkeys(fields, STRING)
    )
    typed_columns = {name: F.nullif(name, F.lit("")) for name in identifiers}
    typed_columns |= {
        name: (parse_volume if name == "volume" else parse_price)(F.col(name))
        for name in OHLCV_COLUMNS
    }
    raw_df = map_rows(files.filter("date IS NOT NULL"), parse_files, schema)
    return raw_df.withColumns({**typed_columns, **date_parts("date")}).select(
        *QUOTES_SCHEMA.names
    )
