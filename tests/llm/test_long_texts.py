"""Tests for every text operator on a document larger than the block size. All texts are synthetic."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotesieve.llm import queries
from quotesieve.llm.corpus import BLOCK_BYTES
from tests.llm import brute_force
from tests.llm.support import collect_by_id, pack_ids, library_encoder, generate_text
from tests.support import rows

pytestmark = pytest.mark.slow

# The last line of the long document, and the entire text of the short one.
LAST_LINE = generate_text(1, 100)


@pytest.fixture(scope="module")
def documents():
    long_text = f"{generate_text(0, 540_000)}\n{LAST_LINE}"
    assert len(long_text) > BLOCK_BYTES
    return {1: LAST_LINE, 2: long_text}


@pytest.fixture(scope="module")
def running(request, spark, documents, tmp_path_factory):
    """Run the selected tests' queries in a thread pool and yield their futures. Each test must be named after its query."""
    data_dir = tmp_path_factory.mktemp("long")
    table = pa.table({"doc_id": list(documents), "text": list(documents.values())})
    pq.write_table(table, data_dir / "documents.parquet")

    def run_query(test_name):
        return rows(
            getattr(queries, test_name.removeprefix("test_"))(spark, str(data_dir))
        )

    test_names = [
        item.name for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {test_name: pool.submit(run_query, test_name) for test_name in test_names}


@pytest.fixture
def report(request, running):
    return running[request.node.name].result()


def test_stored_token_ids(report, documents):
    token_ids = [*library_encoder(queries.BYTE_TOKENIZER)(documents[2]), 2]
    assert collect_by_id(report, "n_tokens", "ids_crc32")[2] == (
        len(token_ids),
        zlib.crc32(pack_ids(token_ids)),
    )


def test_near_duplicates(report, documents):
    assert collect_by_id(
        report, "n_shingles", "component_id"
    ) == brute_force.near_duplicate_groups(documents)


def test_repeated_substrings(report):
    assert collect_by_id(report, "n_removed") == dict.fromkeys(
        (1, 2), len(LAST_LINE.encode())
    )


def test_repeated_lines(report):
    assert collect_by_id(report, "n_removed") == {1: 0, 2: len(LAST_LINE.encode())}


def test_piece_round_trip(report, documents):
    token_ids = [1, *library_encoder(queries.PIECE_MODEL)(documents[2]), 2]
    assert (
        collect_by_id(report, "ids_sha256")[2]
        == sha256(pack_ids(token_ids)).hexdigest()
    )


def test_packed_pieces(report, documents):
    token_ids = [*library_encoder(queries.WORD_TOKENIZER)(documents[2]), 2]
    pieces = [piece for piece in report if piece["doc_id"] == 2]
    assert sum(piece["length"] for piece in pieces) == len(token_ids)
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            pack_ids(token_ids[piece["start"] : piece["start"] + piece["length"]])
        )


def test_exact_duplicates(report, documents):
    digest = sha256(brute_force.collapsed(documents[2]).encode()).hexdigest()
    assert collect_by_id(report, "keep_id", "text_sha256")[2] == (2, digest)


def test_token_counts(report, documents):
    assert collect_by_id(report, "n_tokens")[2] == len(
        library_encoder(queries.WORD_TOKENIZER)(documents[2])
    )
