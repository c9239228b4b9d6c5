"""Tests for the company directory's CSV and JSON Lines formats. All files, including corrupt ones, are synthetic."""

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from quotesieve.plans.directory import read_valid_json_entries
from quotesieve.sources.csv_blocks import read_csv_blocks
from quotesieve.sources.directory import read_directory_csv
from quotesieve.sources.directory_json import read_directory_json, write_directory_json
from tests.support import (
    assert_same_rows,
    collect_values,
    make_df,
    rows,
    session_setting,
)


@pytest.fixture
def small_splits(spark):
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "20000"),
        session_setting(spark, "spark.sql.files.openCostInBytes", "0"),
    ):
        yield


def parse_csv_records(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def test_csv_splits_on_record_boundaries_with_arbitrary_quoting(
    spark, tmp_path, small_splits
):
    tokens = ['"', '""', ",", ',"', '",', "\n", "\n", "\r\n", "\r", "x", "é😀"]
    bodies = ("".join(random.Random(seed).choices(tokens, k=25_000)) for seed in (1, 2))
    file_contents = {f"{i}.csv": f'"a\nb",c\n{body}\n' for i, body in enumerate(bodies)}
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
    blocks = rows(read_csv_blocks(spark, str(tmp_path), chunk_chars=12))
    assert {block["header"] for block in blocks} == {'"a\nb",c\n'}
    for name, text in file_contents.items():
        actual = [
            record
            for block in blocks
            if block["path"].endswith(name)
            for record in parse_csv_records(block["records"])
        ]
        assert sorted(actual) == sorted(parse_csv_records(text)[1:])


def test_large_csv_is_read_in_bounded_blocks(spark, tmp_path, small_splits):
    lines = "".join(f'"two\nlines, ""{n}""",u{n},,firm {n}\r\n' for n in range(3000))
    (tmp_path / "large.csv").write_text(f"Note,URL,isin,name\r\n{lines}")
    (tmp_path / "other.csv").write_text("name,url,isin\nlast,u,ZZ1")
    (tmp_path / "empty.csv").write_text("")
    assert (
        read_csv_blocks(spark, str(tmp_path), 2000)
        .agg(F.max(F.length("records")))
        .first()[0]
        < 2100
    )
    expected = [
        {
            "name": f"firm {n}",
            "url": f"u{n}",
            "isin": None,
            "attrs": [{"label": "note", "value": f'two\nlines, "{n}"'}],
        }
        for n in range(3000)
    ]
    expected.append({"name": "last", "url": "u", "isin": "ZZ1", "attrs": []})
    assert_same_rows(read_directory_csv(spark, str(tmp_path), 2000), expected)


VALID_LINES = {
    '{"name": "plain", "url": "u"}\r': None,
    '{"url": "u", "name": "object", "attrs": {"bse": 500325, "listed": true, "none": null}}': [
        ("bse", "500325"),
        ("listed", "true"),
        ("none", None),
    ],
    '{"name": "more", "url": "u", "attrs": [{"label": "a", "value": 1.5}, {"label": "a"}], "peers": [1, {"b": 2}]}': [
        ("a", "1.5"),
        ("a", None),
        ("peers", '[1,{"b":2}]'),
    ],
}
INVALID_LINES = {
    b'{"name": "\xff", "url": "u"}': "not_utf8",
    b'{"name": "cut", "url": "u': "malformed",
    b'{"name": "a", "url": "u"}{"name": "b", "url": "u"}': "malformed",
    b'{"name": "a", "url": "u"}, 1': "malformed",
    b'{"name": "a", "name": "b", "url": "u"}': "malformed",
    b'["name", "url"]': "not_an_object",
    b"null": "not_an_object",
    b'{"name": "a", "url": null}': "missing_field",
    b'{"Name": "a", "url": "u"}': "missing_field",
    b'{"name": 7, "url": "u"}': "wrong_type",
    b'{"name": "a", "url": "u", "attrs": "none"}': "wrong_type",
    b'{"name": "a", "url": "u", "attrs": [3]}': "wrong_type",
    b'{"name": "a", "url": "u", "attrs": [{"sector": "Steel"}]}': "wrong_type",
}


def test_json_lines_are_parsed_or_quarantined_unchanged(spark, tmp_path):
    (tmp_path / "lines.json").write_bytes(
        b"\n".join([*INVALID_LINES, b"", b" \r", *map(str.encode, VALID_LINES)])
    )
    entries = rows(
        read_valid_json_entries(
            spark, str(tmp_path / "lines.json"), str(tmp_path / "quarantine")
        )
    )
    actual = {
        row["name"]: row["attrs"] and [tuple(attr.values()) for attr in row["attrs"]]
        for row in entries
    }
    assert actual == {
        json.loads(line)["name"]: attrs for line, attrs in VALID_LINES.items()
    }
    assert (
        dict(
            collect_values(
                spark.read.parquet(str(tmp_path / "quarantine")), "line", "fault"
            )
        )
        == INVALID_LINES
    )


def test_json_with_many_labels_is_read_in_splits_without_python_udfs(
    spark, tmp_path, small_splits, capsys
):
    entries = [
        {
            "name": f"{n}\n ",
            "url": "",
            "isin": None,
            "attrs": [{"label": f"{n}.{m}", "value": "1"} for m in range(70)],
        }
        for n in range(300)
    ]
    write_directory_json(
        make_df(spark, "company_directory", entries).coalesce(1), str(tmp_path / "json")
    )
    parsed_df = read_directory_json(spark, str(tmp_path / "json"))
    assert_same_rows(parsed_df.select(*entries[0]), entries)
    parsed_df.explain()
    assert (
        parsed_df.rdd.getNumPartitions() > 10
        and "Python" not in capsys.readouterr().out
    )
