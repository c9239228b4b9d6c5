"""Company directory storage: Parquet snapshots for jobs, and human-readable CSV with one column per label."""

import csv
import io
import json
import re
import sys
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.functions.attributes import get_attributes
from quotesieve.functions.tasks import map_rows
from quotesieve.operators.directory import EXTENDED_DIRECTORY_SCHEMA
from quotesieve.schemas import DIRECTORY_SCHEMA
from quotesieve.sources.csv_blocks import CHUNK_CHARS, read_csv_blocks
from quotesieve.sources.csv_files import write_wide_csv
from quotesieve.sources.snapshots import SnapshotTable

_FIXED_COLUMNS = ("name", "url", "isin")
_ESCAPE_PREFIX = "label:"


def open_directory(spark: SparkSession, root: str) -> SnapshotTable:
    """Open the directory table at ``root``. The ``added`` column flags rows inserted by the last refresh."""
    return SnapshotTable(spark, root, EXTENDED_DIRECTORY_SCHEMA)


def _label_to_header(label: str) -> str:
    """Return the label's CSV header, escaped if it is empty or could collide in a case-insensitive reader."""
    if (
        label
        and label == label.lower()
        and label not in _FIXED_COLUMNS
        and not label.startswith(_ESCAPE_PREFIX)
    ):
        return label
    return _ESCAPE_PREFIX + re.sub(
        r"[^a-z0-9 ]", lambda match: "%" + match[0].encode().hex("%"), label
    )


def _header_to_label(header: str) -> str:
    return (
        unquote(header.removeprefix(_ESCAPE_PREFIX))
        if header.startswith(_ESCAPE_PREFIX)
        else header.lower()
    )


def _array_literal(values: list[str]) -> Column:
    """Build a single array literal from ``values``. ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def write_directory_csv(directory: DataFrame, path: str) -> None:
    """Write the directory as CSV, preserving row order. If an entry has duplicate labels, the last value is written.

    The number of labels is unbounded. They are collected to the driver because they form every file's header row.
    """
    labels_df = (
        directory.select(F.explode("attrs.label").alias("label")).dropna().distinct()
    )
    labels = sorted(row.label for row in labels_df.collect())
    cells = F.concat(
        F.array(*_FIXED_COLUMNS), get_attributes("attrs", _array_literal(labels))
    )
    write_wide_csv(
        directory.select(cells), [*_FIXED_COLUMNS, *map(_label_to_header, labels)], path
    )


def read_directory_csv(
    spark: SparkSession, path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Read a directory from CSV. Headers may be in any case and order; null cells are omitted from ``attrs``.

    Each file is parsed using its own header, and large files are split across tasks.
    """
    return map_rows(
        read_csv_blocks(spark, path, chunk_chars),
        _entries,
        DIRECTORY_SCHEMA,
        batch_size=500,
    )


def _parse_csv_records(text: str) -> Iterator[list[str | None]]:
    return csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL)


def _entries(blocks: Iterable[tuple[str, str, str]]) -> Iterator[tuple]:
    csv.field_size_limit(sys.maxsize)
    for path, header_line, records in blocks:
        headers = [header or "" for header in next(_parse_csv_records(header_line), ())]
        column_indexes = {header.lower(): index for index, header in enumerate(headers)}
        if missing := [name for name in _FIXED_COLUMNS if name not in column_indexes]:
            raise ValueError(f"{path} lacks the columns {missing}")
        for cells in filter(None, _parse_csv_records(records)):
            non_null_cells = {
                index: cell
                for index, cell in enumerate(cells[: len(headers)])
                if cell is not None
            }
            fixed_values = [
                non_null_cells.pop(column_indexes[name], None)
                for name in _FIXED_COLUMNS
            ]
            yield *fixed_values, sorted(
                (_header_to_label(headers[index]), cell)
                for index, cell in non_null_cells.items()
            )
