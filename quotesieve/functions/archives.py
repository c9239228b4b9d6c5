"""Helpers for reading a downloaded day file: a plain or zipped CSV with columns in any order.

Spark's CSV reader matches columns by position and can't open ZIP archives, hence these helpers. They stream
the content, so a decompressed file is never fully loaded into memory.
"""

import csv
import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import TextIO

_READ_CHUNK_SIZE = 1 << 20
_MAX_FIELD_LENGTH = 2**31 - 1
# Python's CSV reader ends a record at a bare CR, so swap it for a lone surrogate, which can't occur in valid UTF-8.
_BARE_CR = re.compile(r"\r(?!\n)")
_CR_PLACEHOLDER = "\ud800"


def _open_text(content: bytes, zipped: bool) -> TextIO:
    stream = io.BytesIO(content)
    if zipped:
        archive = zipfile.ZipFile(stream)
        *other_members, last_member = archive.infolist()
        for member in other_members:
            _drain_stream(archive.open(member))
        stream = archive.open(last_member)
    return io.TextIOWrapper(stream, encoding="utf-8-sig", newline="\n")


def _drain_stream(stream: io.IOBase) -> None:
    """Read the stream to the end, since checksum and UTF-8 errors are only raised on read."""
    while stream.read(_READ_CHUNK_SIZE):
        pass


def _parse_csv(stream: TextIO) -> tuple[list[str], Iterator[list[str]]]:
    csv.field_size_limit(_MAX_FIELD_LENGTH)
    records = (
        (
            [field.replace(_CR_PLACEHOLDER, "\r") for field in record]
            if _CR_PLACEHOLDER in "".join(record)
            else record
        )
        for record in csv.reader(_BARE_CR.sub(_CR_PLACEHOLDER, line) for line in stream)
    )
    return [name.lower() for name in next(records, [])], records


def find_fault(
    content: bytes | None, zipped: bool, fields: Sequence[str]
) -> str | None:
    """Return an error code if the file is unreadable or lacks any of ``fields``, otherwise None."""
    if not content:
        return "empty"
    try:
        stream = _open_text(content, zipped)
        header, _ = _parse_csv(stream)
        _drain_stream(stream)
    except UnicodeDecodeError:
        return "not_utf8"
    except Exception:
        # Corrupt archives raise many different errors, from zlib.error to a negative seek.
        if not zipped:
            raise
        return "bad_archive"
    return None if set(fields) <= set(header) else "missing_columns"


def read_records(
    content: bytes, zipped: bool, fields: Sequence[str]
) -> Iterator[tuple[str, ...]]:
    """Yield the ``fields`` of each record, skipping empty lines. Missing values and columns become empty strings."""
    header, records = _parse_csv(_open_text(content, zipped))
    get_fields = itemgetter(
        *(header.index(name) if name in header else -1 for name in fields)
    )
    padding = [""] * len(header)
    return (get_fields(record + padding) for record in records if record)
