"""Read CSV files of any size and width as blocks of complete records, each paired with its file's header.

Spark's CSV reader can't split files with multiline fields, and it adds every column to the query plan. This module
reads files as lines instead, so parallelism scales with file size. A task can't tell whether a chunk of lines starts
inside a quoted field, so it computes the end offset of the last complete record for both cases. A sequential pass over
only this metadata then determines which case applies, and each partial record is carried over to the next block.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.functions.tasks import column_function, map_rows
from quotesieve.operators.joins import lookup_join
from quotesieve.schemas import LONG, STRING, record
from quotesieve.session import checkpoint

CHUNK_CHARS = 1 << 20
# A quote is only special at the start of a field. An unterminated quoted field consumes the rest of the text.
_RECORD_PATTERN = r'(?:(?<![^,\r\n])"(?:[^"]++|"")*+"?|[^"\r\n]++|")*+(?:\r\n?|\n)'
_FIRST_RECORD = re.compile(f"(?:{_RECORD_PATTERN})?")
_WHOLE_RECORDS = re.compile(f"(?:{_RECORD_PATTERN})*+")
_CHUNK_POSITION_SCHEMA = record(path=STRING, split=LONG, chunk=LONG)


def read_csv_blocks(
    spark: SparkSession, path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Read the UTF-8 files at ``path`` as ``(path, header, records)`` rows, one per block of records.

    Each row holds at most about ``chunk_chars`` characters plus one record.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    chunk_schema = record(
        *_CHUNK_POSITION_SCHEMA, text=STRING, end_if_unquoted=LONG, end_if_quoted=LONG
    )
    chunks = checkpoint(
        map_rows(
            lines,
            lambda rows: _chunk_lines(rows, chunk_chars),
            chunk_schema,
            batch_size=8,
        )
    )

    chunk_metadata = (
        chunks.withColumn("text", F.length("text"))
        .repartition("path")
        .sortWithinPartitions(*_CHUNK_POSITION_SCHEMA.names)
    )
    boundaries = map_rows(
        chunk_metadata,
        _resolve_record_boundaries,
        record(*_CHUNK_POSITION_SCHEMA, end=LONG, block=LONG),
    )
    complete_records = F.expr("struct(block, left(text, int(end)) AS part)")
    partial_record = F.expr(
        "struct(block + int(end > 0) AS block, substr(text, int(end) + 1) AS part)"
    )
    parts = chunks.join(boundaries, _CHUNK_POSITION_SCHEMA.names).select(
        *_CHUNK_POSITION_SCHEMA.names,
        F.inline(F.array(complete_records, partial_record)),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("split", "chunk", "part")))
    blocks = checkpoint(
        parts.groupBy("path", "block").agg(
            F.array_join(sorted_parts["part"], "").alias("text")
        )
    )

    extract_header = column_function(lambda text: _FIRST_RECORD.match(text)[0], STRING)
    headers = blocks.filter("block = 0").select(
        "path", extract_header("text").alias("header")
    )
    records = F.expr("if(block = 0, substr(text, length(header) + 1), text)").alias(
        "records"
    )
    return lookup_join(blocks, headers, ["path"]).select("path", "header", records)


def _chunk_lines(lines: Iterator[tuple], chunk_chars: int) -> Iterator[tuple]:
    """Group a partition's lines into chunks, with the last record boundary for both an unquoted and a quoted start."""

    def assign_chunk_keys() -> Iterator[tuple[tuple, str]]:
        offset = 0
        for path, split, line in lines:
            yield (path, split, offset // chunk_chars), line
            offset += len(line) + 1

    for chunk_key, chunk in groupby(assign_chunk_keys(), itemgetter(0)):
        text = "".join(f"{line}\n" for _, line in chunk)
        yield *chunk_key, text, _WHOLE_RECORDS.match(text).end(), max(
            _WHOLE_RECORDS.match(f'"{text}').end() - 1, 0
        )


def _resolve_record_boundaries(notes: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each chunk's actual last record boundary and block number. The chunk metadata must be in file order."""
    for _, chunks in groupby(notes, itemgetter(0)):
        block, starts_in_quotes = 0, False
        for *chunk_key, length, end_if_unquoted, end_if_quoted in chunks:
            end = end_if_quoted if starts_in_quotes else end_if_unquoted
            yield *chunk_key, end, block
            block = block + (end > 0)
            starts_in_quotes = end < length
