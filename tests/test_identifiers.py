"""Tests for identifier repair, lineage, and the underlying graph and ordering operators."""

import random

import pytest
from pyspark.sql import functions as F

from quotesieve.markets import PLACEHOLDER_ISIN
from quotesieve.operators.graphs import (
    find_connected_components,
    compute_shortest_depths,
)
from quotesieve.operators.history import PriceHistory
from quotesieve.operators.identifiers import (
    Crosswalk,
    RowCountError,
    require_same_row_count,
)
from quotesieve.operators.inspection import lookup_quotes
from quotesieve.operators.lineage import group_into_securities
from quotesieve.plans.history import export_history, repair_history
from quotesieve.schemas import INT, record
from quotesieve.session import create_literal_df
from quotesieve.sources.checked_write import InvariantViolationError
from tests.support import collect_values, day, make_df, quote


def legacy_quote(code, volume):
    return quote(
        "06-03",
        volume=volume,
        exchange="BSE",
        symbol="OLD NAME  ",
        isin=code,
        alt_id=None,
    )


def new(trade_date, code, symbol):
    return quote(
        trade_date, exchange="BSE", symbol=symbol, isin=f"ZZ{symbol}", alt_id=code
    )


BSE_ROWS = [
    *(
        legacy_quote(code, volume)
        for volume, code in enumerate(["1.0", "2", "3", None])
    ),
    new("08-01", "1", "BEFORE"),
    new("08-01", "2", "GONE"),
    new("08-30", "1", "NOW"),
    new("08-30", "1.0", "NOW"),
    new("08-30", "3", "ONE"),
    new("08-30", "3", "OTHER"),
]


def test_legacy_rows_get_unambiguous_identifiers_from_latest_date(spark, tmp_path):
    stored_df = make_df(spark, "stored_quotes", BSE_ROWS)
    repaired_df, metrics = repair_history(
        stored_df, str(tmp_path / "repaired"), str(tmp_path / "ambiguous")
    )
    assert (metrics["n_rows"], metrics["n_unlisted"], metrics["n_without_code"]) == (
        10,
        3,
        1,
    )
    assert collect_values(
        repaired_df.filter("quarter = 2"), "volume", "alt_id", "symbol", "isin"
    ) == [
        (0, "1", "NOW", "ZZNOW"),
        (1, "2", None, None),
        (2, "3", None, None),
        (3, None, None, None),
    ]
    assert collect_values(spark.read.parquet(str(tmp_path / "ambiguous")), "code") == [
        "3"
    ]


@pytest.mark.parametrize(
    ("as_of", "effective"), [("06-10", "06-10"), ("08-30", "08-30"), ("12-24", "08-30")]
)
def test_crosswalk_is_independent_of_as_of_date(spark, as_of, effective):
    history = PriceHistory(make_df(spark, "stored_quotes", BSE_ROWS), day(as_of))
    assert history.day == day(effective)
    assert collect_values(history.listed().filter("date < '2024-07-01'"), "symbol") == [
        "NOW"
    ]


def test_crosswalk_join_fan_out_is_detected(spark, tmp_path, monkeypatch):
    history = PriceHistory(make_df(spark, "stored_quotes", BSE_ROWS))
    entries_df = history.crosswalk.entries
    history.crosswalk = Crosswalk(entries_df.union(entries_df), 4)
    with pytest.raises(RowCountError, match=r"\+2"):
        require_same_row_count(history.stored, history.repaired())
    monkeypatch.setattr(Crosswalk, "of_day", lambda *_: history.crosswalk)
    with pytest.raises(InvariantViolationError, match="n_rows went from 10 to 12"):
        repair_history(
            history.stored, str(tmp_path / "repaired"), str(tmp_path / "ambiguous")
        )


def test_lookup_arguments_are_optional(spark):
    quotes_df = PriceHistory(make_df(spark, "stored_quotes", BSE_ROWS)).repaired()
    assert lookup_quotes(quotes_df).count() == len(BSE_ROWS)
    assert collect_values(
        lookup_quotes(quotes_df, identifiers=["2"], symbols=["ONE"], quarter=3),
        "symbol",
    ) == ["GONE", "ONE"]
    assert (
        lookup_quotes(
            quotes_df, identifiers=["ZZNOW", "ZZNOW"], since=day("08-30"), year=2024
        ).count()
        == 2
    )
    assert lookup_quotes(quotes_df, symbols=[]).isEmpty()


def test_listings_are_linked_by_shared_code_but_not_placeholder_isin(spark):
    listings = [
        ("A", PLACEHOLDER_ISIN, "1"),
        ("B", PLACEHOLDER_ISIN, "2"),
        ("C", "ZZ9", "2"),
        ("D", "ZZ9", None),
    ]
    quotes_df = make_df(
        spark,
        "stored_quotes",
        [quote("08-30", symbol=s, isin=i, alt_id=code) for s, i, code in listings],
    )
    actual = collect_values(
        group_into_securities(quotes_df), "symbol", "root_symbol", "n_listings"
    )
    assert actual == [("A", "A", 1), ("B", "B", 3), ("C", "B", 3), ("D", "B", 3)]


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1999, n) for n in range(1000, 1999)),
    ]
    edges += [(5001, 5002), (5002, 5000), (5000, 5001), (7000, 7000)]
    roots = dict(
        find_connected_components(
            create_literal_df(spark, edges, record(a=INT, b=INT))
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        range(1001, 2000), 1000
    ) | {5001: 5000, 5002: 5000}


def test_depths_use_shortest_path_and_ignore_cycles(spark):
    edges_df = create_literal_df(
        spark,
        [(0, 1), (1, 2), (2, 3), (3, 4), (0, 2), (4, 0), (9, 0)],
        record(source=INT, target=INT),
    )
    depths_df = compute_shortest_depths(
        create_literal_df(spark, [(0,)], record(node=INT)), edges_df
    )
    assert dict(depths_df.collect()) == {0: 0, 1: 1, 2: 1, 3: 2, 4: 3}


def test_exported_files_are_sorted_and_balanced_under_skew(spark, tmp_path):
    quotes = [quote("08-30", symbol="HOT")] * 1500 + [
        quote("08-30", symbol=f"{n % 90}{n}") for n in range(500)
    ]
    exported_df = export_history(
        make_df(spark, "stored_quotes", quotes).repartition(8),
        str(tmp_path / "history"),
    )
    rows_in_file_order = exported_df.orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).collect()
    assert [row.position for row in rows_in_file_order] == list(range(1, 2001))
    assert [row.symbol for row in rows_in_file_order] == sorted(
        row["symbol"] for row in quotes
    )
    assert (
        exported_df.groupBy("_metadata.file_name")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 500
    )
