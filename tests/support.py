"""Test helpers for building small inputs and comparing results as multisets."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from quotesieve.queries import SCREEN_DAY
from quotesieve.queries.catalog import discover_queries
from quotesieve.queries.definitions import load_sql_definition
from quotesieve.sources.tables import TABLE_SCHEMAS

HEADER = (
    "Src,TckrSymb,ISIN,FinInstrmId,SctySrs,OpnPric,HghPric,LwPric,ClsPric,TtlTradgVol"
)


def day(text):
    """Parse a ``yyyy-mm-dd`` or ``mm-dd`` date. The year defaults to 2024."""
    return date.fromisoformat(text if len(text) == 10 else f"2024-{text}")


def quote(
    trade_date,
    close=10,
    volume=100,
    *,
    symbol="ALPHA",
    isin="ZZ1",
    exchange="NSE",
    alt_id="1",
    **prices,
):
    """Build a stored quote row. Open, high and low default to the close."""
    trade_date = day(trade_date) if isinstance(trade_date, str) else trade_date
    prices = {"open": close, "high": close, "low": close, "close": close} | prices
    return {
        "symbol": symbol,
        "isin": isin,
        "alt_id": alt_id,
        "exchange": exchange,
        "date": trade_date,
        **{
            name: None if price is None else Decimal(str(price))
            for name, price in prices.items()
        },
        "volume": volume,
        "year": trade_date.year,
        "month": trade_date.month,
        "day": trade_date.day,
        "ym": f"{trade_date:%Y%m}",
    }


def alert(run_date, label, *, symbol="ALPHA", isin="ZZ1", exchange="NSE"):
    """Build an alert history row."""
    run_date = day(run_date) if isinstance(run_date, str) else run_date
    identifiers = {"isin": isin, "exchange": exchange, "symbol": symbol}
    return identifiers | {
        "filter": label,
        "date_str": f"{run_date:%Y%m%d}",
        "run_date": run_date,
    }


def day_file(exchange, symbol="ALPHA"):
    """Return the CSV bytes of a day file with one equity, priced at 20 with a volume of one million."""
    return f"{HEADER}\n{exchange},{symbol},ZZ1,1,EQ,20,20,20,20,1000000\n".encode()


def make_arrow_table(table_name, records):
    """Convert dicts to an Arrow table with the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def make_df(spark, table_name, records):
    return spark.createDataFrame(
        make_arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write each table to ``folder`` as a Parquet file and return the directory path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name, records in tables.items():
        pq.write_table(
            make_arrow_table(table_name, records), f"{folder}/{table_name}.parquet"
        )
    return str(folder)


def write_landing_file(landing_dir, table_name, records):
    """Add a file to a landing directory with an increasing mtime, since streams read files in mtime order."""
    landing_dir.mkdir(exist_ok=True)
    index = len(list(landing_dir.iterdir()))
    pq.write_table(
        make_arrow_table(table_name, records), landing_dir / f"{index}.parquet"
    )
    os.utime(landing_dir / f"{index}.parquet", (time.time() + index,) * 2)


def read_table(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def rows(result):
    """Collect a DataFrame or an iterable of dicts into a list of dicts."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_values(result, *columns):
    """Collect one column's values, or tuples of several columns, in a deterministic order."""
    values = [
        tuple(row[name] for name in columns) if len(columns) > 1 else row[columns[0]]
        for row in rows(result)
    ]
    return sorted(values, key=repr)


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return tuple((name, _to_comparable(item)) for name, item in value.items())
    return tuple(map(_to_comparable, value)) if isinstance(value, list) else value


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets, including column order. Doubles are compared to ten significant digits."""
    actual, expected = (
        Counter(map(_to_comparable, rows(result))) for result in (actual, expected)
    )
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def run_queries(request, spark, folder):
    """Concurrently run the queries named by a module's selected tests and return their futures by name.

    On tiny inputs, runtime is dominated by single-threaded query planning.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    names = {
        test.callspec.params["name"] for test in tests if "results" in test.fixturenames
    }
    queries = discover_queries()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda query: rows(query(spark, folder)), queries[name])
            for name in sorted(names)
        }


@contextmanager
def session_setting(spark, key, value):
    """Override a Spark SQL config for the duration of a ``with`` block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def unreadable(paths):
    """Temporarily zero out files so that reading them fails, and assert that the block does not overwrite them."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        assert path.read_bytes() == bytes(len(content))
        path.write_bytes(content)


@contextmanager
def rows_written(folder):
    """Yield a list that, on exit, receives the total row count of the new Parquet files under ``folder``."""
    existing_files = set(folder.rglob("*.parquet"))
    row_counts = []
    yield row_counts
    row_counts.append(
        sum(
            pq.read_metadata(path).num_rows
            for path in set(folder.rglob("*.parquet")) - existing_files
        )
    )


def find_shuffles_with_column(df, column):
    """Return the physical plan subtree, as a string, of each shuffle whose schema includes ``column``."""
    plan = df._jdf.queryExecution().executedPlan()
    shuffles = []
    queue = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    for node in queue:
        queue += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in list(node.schema().names()):
            shuffles.append(node.toString())
    return shuffles


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stop_after(owner, method, n_calls=1):
    """Simulate a crash right after the n-th call to a method completes, and expect the block to raise it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == n_calls:
            raise SimulatedCrash("stopped for the test")
        return result

    with patch.object(owner, method, wrapper), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def run_sql(folder, name, as_of=SCREEN_DAY, **overrides):
    """Run a SQL definition in DuckDB over ``folder`` and return its rows. ``overrides`` supplies rows per table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            if table in overrides:
                conn.register(table, make_arrow_table(table, overrides[table]))
            elif Path(f"{folder}/{table}.parquet").exists():
                conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        statement = load_sql_definition(name).replace(
            f"DATE '{SCREEN_DAY}'", f"DATE '{as_of}'"
        )
        return conn.sql(statement).to_arrow_table().to_pylist()
