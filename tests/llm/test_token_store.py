"""Tests for wavelet matrix operations against a plain list, and for token store round trips."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotesieve.llm.queries import BYTE_TOKENIZER
from quotesieve.llm.token_store import TokenStore
from quotesieve.llm.vocabularies import tokenizer_path
from quotesieve.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    collect_by_id,
    make_docs_df,
    pack_ids,
    library_encoder,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import collect_values

GIVEN, DOCUMENTS = make_edge_case_corpus(
    [generate_text(0, 20_000), *(generate_text(seed, 100) for seed in range(40))]
)


@settings(deadline=None)
@given(
    st.sampled_from([1, 5, 255, 50_256, 300_000]).flatmap(
        lambda max_id: st.lists(st.integers(0, max_id))
    ),
    st.data(),
)
def test_access_rank_and_select(tokens, data):
    tokens = tokens * data.draw(st.sampled_from([1, 8, 64]))
    original = WaveletMatrix.build(np.array(tokens, np.uint32))
    matrix = WaveletMatrix(
        original.alphabet, [plane.data for plane in original.planes], len(tokens)
    )
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(len(tokens))).tolist()
        == tokens
    )
    for token in [*tokens[:3], 0, 7, 2**33, -1]:
        ranks = matrix.rank(np.full(len(tokens) + 1, token), np.arange(len(tokens) + 1))
        assert ranks.tolist() == list(
            accumulate((other == token for other in tokens), initial=0)
        )
        assert matrix.find(token).tolist() == [
            position for position, other in enumerate(tokens) if other == token
        ]


@pytest.mark.parametrize("n_different", [256, 257, 70_000])
def test_large_alphabet_round_trip(n_different):
    tokens = (
        np.random.default_rng(0).permutation(200_000).astype(np.uint32) % n_different
    )
    matrix = WaveletMatrix.build(3 * tokens)
    assert len(matrix.planes) == (n_different - 1).bit_length()
    assert np.array_equal(matrix.tokens(), 3 * tokens)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens")
    TokenStore.write(
        make_docs_df(spark, GIVEN),
        str(path),
        tokenizer_path(BYTE_TOKENIZER),
        2,
        shard_tokens=3000,
    )
    return path


@pytest.fixture(scope="module")
def ids():
    return {
        doc_id: [*library_encoder(BYTE_TOKENIZER)(DOCUMENTS[doc_id]), 2]
        for doc_id in sorted(DOCUMENTS)
    }


@pytest.fixture(scope="module")
def stream(ids):
    tokens = (
        (doc_id, offset, token)
        for doc_id, token_ids in ids.items()
        for offset, token in enumerate(token_ids)
    )
    return [(position, *token) for position, token in enumerate(tokens)]


def test_reads_documents_back_in_order(spark, folder, ids):
    starts = dict(zip(ids, accumulate(map(len, ids.values()), initial=0), strict=False))
    expected = {
        doc_id: (starts[doc_id], len(token_ids), pack_ids(token_ids))
        for doc_id, token_ids in ids.items()
    }
    assert (
        collect_by_id(TokenStore(spark, folder).documents(), "start", "n_tokens", "ids")
        == expected
    )


def test_writes_one_file_per_shard(spark, folder):
    assert (
        len(list(folder.glob("shards/*.parquet")))
        == spark.read.parquet(f"{folder}/shards").count()
        > 3
    )


@pytest.mark.parametrize(("start", "stop"), [(-5, 3), (60_000, 10**9), (10**9, 10**10)])
def test_reads_tokens_by_position(spark, folder, stream, start, stop):
    actual = collect_values(
        TokenStore(spark, folder).tokens(start, stop),
        "position",
        "doc_id",
        "offset",
        "token",
    )
    assert sorted(actual) == stream[max(start, 0) : stop]


def test_token_counts_and_occurrences(spark, folder, stream):
    store = TokenStore(spark, folder)
    query_tokens = [2, stream[0][3], 50_256, 70_000]
    expected = {token: sum(row[3] == token for row in stream) for token in query_tokens}
    assert dict(collect_values(store.count(query_tokens), "token", "n")) == expected
    occurrences = collect_values(store.occurrences(2), "position", "doc_id", "offset")
    assert sorted(occurrences) == [row[:3] for row in stream if row[3] == 2]


def test_empty_store_returns_no_rows(spark, tmp_path):
    store = TokenStore.write(
        make_docs_df(spark, []), str(tmp_path), tokenizer_path(BYTE_TOKENIZER), 2
    )
    assert store.documents().count() == store.occurrences(2).count() == 0
