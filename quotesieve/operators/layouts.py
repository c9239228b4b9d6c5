"""Parse raw day-file lines, in the current layout or either legacy layout, into typed quotes."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.dates import date_parts, day_file_date
from quotesieve.functions.logic import any_of, is_true
from quotesieve.functions.numbers import parse_price, parse_volume
from quotesieve.functions.prices import total, traded_value
from quotesieve.markets import BSE, EXCHANGES, NSE, Exchange
from quotesieve.operators.calendar import ExchangeDay, collect_days, filter_by_days
from quotesieve.schemas import DAY_FILE_FIELDS, OHLCV_COLUMNS, QUOTES_SCHEMA

# Map each quote column to its source column in the day file.
_IDENTIFIER_SOURCE_COLUMNS = {
    "symbol": "tckrsymb",
    "isin": "isin",
    "alt_id": "fininstrmid",
    "exchange": "src",
}
_PRICE_SOURCE_COLUMNS = {
    "open": "opnpric",
    "high": "hghpric",
    "low": "lwpric",
    "close": "clspric",
}
_VOLUME_SOURCE_COLUMN = "ttltradgvol"


def is_equity(exchanges: Sequence[Exchange] = EXCHANGES) -> Column:
    """Return whether a day-file line is an equity according to its exchange's series rules."""
    series = F.col("sctysrs")

    def is_equity_series(exchange: Exchange) -> Column:
        if exchange.only_series:
            return series.isin(*exchange.only_series)
        return ~is_true(series.isin(*exchange.except_series))

    return is_true(
        any_of(
            (F.col("src") == exchange.name) & is_equity_series(exchange)
            for exchange in exchanges
        )
    )


def _add_typed_fields(lines: DataFrame) -> DataFrame:
    prices = [
        parse_price(F.col(source)).alias(name)
        for name, source in _PRICE_SOURCE_COLUMNS.items()
    ]
    typed_fields = F.struct(
        day_file_date().alias("date"),
        *prices,
        parse_volume(F.col(_VOLUME_SOURCE_COLUMN)).alias("volume"),
    )
    # Use a generator so each field is parsed once; with a projection, every filter would parse it again.
    return lines.select("*", F.inline(F.array(typed_fields)))


def normalize(
    lines: DataFrame,
    exchanges: Sequence[Exchange] = EXCHANGES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert equity lines from validly named files to the quotes schema, followed by the input's ``keep`` columns.

    Unparseable numbers become null and the row is retained.
    """
    identifiers = {
        name: F.col(source) for name, source in _IDENTIFIER_SOURCE_COLUMNS.items()
    }
    return (
        _add_typed_fields(lines.filter(is_equity(exchanges)))
        .filter(F.col("date").isNotNull())
        .withColumns({**identifiers, **date_parts("date")})
        .select(*QUOTES_SCHEMA.names, *keep)
    )


def add_verdict(
    lines: DataFrame, exchanges: Sequence[Exchange] = EXCHANGES
) -> DataFrame:
    """Validate day-file lines and add a ``verdict`` column: ``ok``, or the first check that failed."""
    ohlcv_cols = [F.col(name) for name in OHLCV_COLUMNS]
    missing_identifier = any_of(
        ~is_true(F.col(name) != "") for name in ("tckrsymb", "isin")
    )
    outside_range = any_of(
        ~F.col(name).between(F.col("low"), F.col("high")) for name in ("open", "close")
    )
    verdict = (
        F.when(F.col("date").isNull(), "bad_file_name")
        .when(~is_equity(exchanges), "not_equity")
        .when(missing_identifier, "no_identifier")
        .when(any_of(column.isNull() for column in ohlcv_cols), "bad_number")
        .when(any_of(column < 0 for column in ohlcv_cols) | outside_range, "bad_range")
        .otherwise("ok")
    )
    return _add_typed_fields(lines).select(*lines.columns, verdict.alias("verdict"))


def count_verdicts(validated_lines: DataFrame) -> DataFrame:
    """Count total and distinct lines per file and verdict."""
    return (
        validated_lines.groupBy("file_name", "verdict", *DAY_FILE_FIELDS)
        .count()
        .groupBy("file_name", "verdict")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct"))
    )


def normalize_legacy(lines: DataFrame) -> DataFrame:
    """Convert legacy NSE and BSE lines of all series to a common typed schema. BSE's scrip code goes in ``isin``."""

    def select_by_exchange(nse_col: str, bse_expr: Column) -> Column:
        return F.when(F.col("exchange") == NSE.name, F.col(nse_col)).otherwise(bse_expr)

    bse_series = F.when(F.col("sc_type") == "Q", "EQ").otherwise(F.col("sc_type"))
    typed_df = lines.filter(F.col("exchange").isin(NSE.name, BSE.name)).select(
        "exchange",
        day_file_date().alias("date"),
        select_by_exchange("symbol", F.col("sc_name")).alias("symbol"),
        select_by_exchange("isin", F.col("sc_code")).alias("isin"),
        select_by_exchange("series", bse_series).alias("series"),
        *(parse_price(F.col(name)).alias(name) for name in _PRICE_SOURCE_COLUMNS),
        parse_volume(select_by_exchange("tottrdqty", F.col("no_of_shrs"))).alias(
            "volume"
        ),
    )
    return typed_df.filter(F.col("date").isNotNull())


def get_legacy_equity_quotes(lines: DataFrame) -> DataFrame:
    """Convert legacy equity lines to the quotes schema. The null ``alt_id`` marks BSE rows for identifier repair."""
    return (
        normalize_legacy(lines)
        .filter(F.col("series") == "EQ")
        .withColumns({"alt_id": F.lit(None).cast("string"), **date_parts("date")})
        .select(*QUOTES_SCHEMA.names)
    )


def merge_sources(
    sources: Mapping[str, DataFrame],
) -> tuple[DataFrame, set[ExchangeDay]]:
    """Union quotes, taking each exchange-day entirely from the first source that has it, recorded in ``source``.

    Returns the rows and their exchange-days. Days are assigned to sources up front, so no quotes are shuffled.
    """
    source_dfs, seen_days = [], set()
    for name, quotes in sources.items():
        days = collect_days(quotes)
        source_dfs.append(
            (
                filter_by_days(quotes, days - seen_days) if days & seen_days else quotes
            ).withColumn("source", F.lit(name))
        )
        seen_days |= days
    return reduce(DataFrame.unionByName, source_dfs), seen_days


def diff_quotes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the listings whose rows differ, compared as multisets, on the exchange-days present in both inputs."""
    stored = filter_by_days(stored, collect_days(delivered))
    delivered = filter_by_days(delivered, collect_days(stored))
    key_cols = ["exchange", "date", "symbol", "isin"]
    is_delivered = F.col("is_delivered")
    combined_df = stored.selectExpr("*", "false AS is_delivered").unionByName(
        delivered.selectExpr("*", "true AS is_delivered")
    )
    version_counts = combined_df.groupBy(*key_cols, *OHLCV_COLUMNS).agg(
        F.count_if(~is_delivered).alias("n_stored"),
        F.count_if(is_delivered).alias("n_delivered"),
    )
    count_delta = F.col("n_delivered") - F.col("n_stored")
    change_type = F.when(F.sum("n_stored") == 0, "added").when(
        F.sum("n_delivered") == 0, "removed"
    )
    return (
        version_counts.groupBy(*key_cols)
        .agg(
            change_type.when(F.bool_or(count_delta != 0), "changed").alias("change"),
            F.sum("n_stored").alias("n_stored"),
            F.sum("n_delivered").alias("n_delivered"),
            total(traded_value() * count_delta).alias("value_change"),
        )
        .filter(F.col("change").isNotNull())
    )
