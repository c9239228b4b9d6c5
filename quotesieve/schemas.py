"""Explicit schemas for all input and stored tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
# Use decimals for money so that sums, and the strict thresholds on them, don't depend on partition order.
PRICE = DecimalType(18, 4)
MONEY = DecimalType(38, 4)

# A listing is one security under one symbol on one exchange.
LISTING_KEYS = ("exchange", "symbol", "isin")
OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")
# The columns read from day files, as lowercase header names.
DAY_FILE_FIELDS = (
    "src",
    "tckrsymb",
    "isin",
    "fininstrmid",
    "sctysrs",
    "opnpric",
    "hghpric",
    "lwpric",
    "clspric",
    "ttltradgvol",
)


def record(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by a nullable field for each keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


QUOTES_SCHEMA = record(
    symbol=STRING,
    isin=STRING,
    alt_id=STRING,
    exchange=STRING,
    date=DATE,
    open=PRICE,
    high=PRICE,
    low=PRICE,
    close=PRICE,
    volume=LONG,
    year=INT,
    month=INT,
    day=INT,
    ym=STRING,
)
EXCHANGE_DAYS_SCHEMA = record(exchange=STRING, date=DATE)
DAY_FILES_SCHEMA = record(
    file_id=LONG,
    exchange=STRING,
    file_name=STRING,
    segment=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    error=STRING,
    content=BINARY,
)
RAW_QUOTES_SCHEMA = record(
    file_name=STRING, landed_at=TIMESTAMP, **dict.fromkeys(DAY_FILE_FIELDS, STRING)
)
LEGACY_QUOTES_SCHEMA = record(
    file_name=STRING,
    exchange=STRING,
    symbol=STRING,
    series=STRING,
    isin=STRING,
    tottrdqty=STRING,
    sc_code=STRING,
    sc_name=STRING,
    sc_type=STRING,
    no_of_shrs=STRING,
    open=STRING,
    high=STRING,
    low=STRING,
    close=STRING,
)

WATCHLIST_SCHEMA = record(
    isin=STRING, exchange=STRING, symbol=STRING, filter=STRING, date_str=STRING
)
ALERTS_SCHEMA = record(*WATCHLIST_SCHEMA, run_date=DATE)

PAGES_SCHEMA = record(url=STRING, html=STRING, fetched_at=TIMESTAMP)
SELECTORS_SCHEMA = record(field=STRING, identifier=STRING)
LINKS_SCHEMA = record(name=STRING, url=STRING, page_pos=INT, link_pos=INT)
LABELLED_VALUES_TYPE = ArrayType(record(label=STRING, value=STRING))
DIRECTORY_SCHEMA = record(
    name=STRING, url=STRING, isin=STRING, attrs=LABELLED_VALUES_TYPE
)
SEARCH_RESULTS_SCHEMA = record(term=STRING, rank=INT, url=STRING)

# Recorded exchange and site responses, by URL and attempt. A response applies until a higher try_no supersedes it.
FILE_RESPONSES_SCHEMA = record(
    answer_id=LONG,
    url=STRING,
    segment=LONG,
    try_no=INT,
    http_status=INT,
    delay_ms=INT,
    content=BINARY,
)
SITE_RESPONSES_SCHEMA = record(
    answer_id=LONG, url=STRING, try_no=INT, http_status=INT, delay_ms=INT, body=STRING
)
