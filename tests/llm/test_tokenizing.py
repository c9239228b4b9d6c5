"""Check that encoding, decoding and token counts match the tokenizer libraries' output on whole texts."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from quotesieve.llm.chunk_tables import count_tokens, decode_pieces, encode_pieces
from quotesieve.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, WORD_TOKENIZER
from quotesieve.llm.vocabularies import JsonSegmenter, PieceSegmenter, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    pack_ids,
    library_encoder,
    make_edge_case_corpus,
    piece_model,
    generate_text,
)

TOKENIZERS = [BYTE_TOKENIZER, WORD_TOKENIZER, PIECE_MODEL]
FRAGMENTS = [*"abZéÉß sd'.,|<>=09\n\t\r▁\u00a0\u2003\u3000\u0085\x1c\u0301\u0338Σ日😀"]
FRAGMENTS += ["  ", "the", "'ll", "<|endoftext|>"]
# The corpus spans multiple blocks, to exercise combining dictionaries from different blocks.
GIVEN, DOCUMENTS = make_edge_case_corpus(
    [generate_text(0, 60_000), *(generate_text(seed % 20, 800) for seed in range(60))]
)


@cache
def segmenter(name):
    return (PieceSegmenter if name == PIECE_MODEL else JsonSegmenter)(
        Path(tokenizer_path(name)).read_bytes()
    )


def encode_texts(text_segmenter, texts):
    return (
        text_segmenter.encode(pa.chunked_array([texts], pa.string()))
        .to_arrow()
        .to_pylist()
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=8,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(name, texts):
    assert encode_texts(segmenter(name), texts) == [
        pack_ids(library_encoder(name)(text)) for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "chunks"),
    [
        (BYTE_TOKENIZER, ["to", " be", ",", "  to"]),
        (WORD_TOKENIZER, ["to", " be", ",", "  to"]),
        (PIECE_MODEL, [" to", " be,", "  to", " be"]),
    ],
)
def test_splits_text_into_word_chunks(name, chunks):
    actual, _ = segmenter(name).cut(pa.chunked_array([["to be,  to be"]]))
    assert actual.to_pylist() == [chunk.encode() for chunk in chunks]


def test_encodes_whole_texts_when_tokens_can_span_words():
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_bytes())
    config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
    expected = [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        encode_texts(JsonSegmenter(json.dumps(config).encode()), EDGE_CASE_TEXTS)
        == expected
    )


def test_encode_and_decode_match_sentencepiece(spark):
    model_path = tokenizer_path(PIECE_MODEL)
    ids = {
        doc_id: piece_model().encode(text, add_bos=True, add_eos=True)
        for doc_id, text in DOCUMENTS.items()
    }
    expected = {
        doc_id: (len(tokens), pack_ids(tokens), piece_model().decode(tokens))
        for doc_id, tokens in ids.items()
    }
    decoded_df = decode_pieces(
        encode_pieces(make_docs_df(spark, GIVEN), model_path), model_path
    )
    assert collect_by_id(decoded_df, "n_tokens", "ids", "text") == expected
    assert (
        collect_by_id(
            encode_pieces(make_docs_df(spark, GIVEN), model_path, and_decode=True),
            "n_tokens",
            "ids",
            "text",
        )
        == expected
    )


def test_bos_and_eos_tokens_can_be_omitted(spark):
    model_path = tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(
        make_docs_df(spark, [(1, "a b"), (2, None)]),
        model_path,
        add_begin=False,
        add_end=False,
    )
    encoded_df = encoded_df.unionByName(
        spark.sql("SELECT 3 AS doc_id"), allowMissingColumns=True
    )
    expected = {
        1: (pack_ids(piece_model().encode("a b")), "a b"),
        2: (b"", ""),
        3: (None, None),
    }
    assert (
        collect_by_id(decode_pieces(encoded_df, model_path), "ids", "text") == expected
    )


def test_encode_pieces_requires_sentencepiece_model(spark):
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        encode_pieces(make_docs_df(spark, []), tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_match_library(spark, name):
    expected = {
        doc_id: (len(text.encode()), len(library_encoder(name)(text)))
        for doc_id, text in DOCUMENTS.items()
    }
    assert (
        collect_by_id(
            count_tokens(make_docs_df(spark, GIVEN), tokenizer_path(name)),
            "n_bytes",
            "n_tokens",
        )
        == expected
    )


@pytest.mark.parametrize("given_rows", [[], [(5, None)]])
def test_handles_empty_corpus_and_null_text(spark, given_rows):
    docs_df = make_docs_df(spark, given_rows)
    ids = [doc_id for doc_id, _ in given_rows]
    assert collect_by_id(
        count_tokens(docs_df, tokenizer_path(WORD_TOKENIZER)), "n_tokens"
    ) == dict.fromkeys(ids, 0)
    assert collect_by_id(
        encode_pieces(docs_df, tokenizer_path(PIECE_MODEL)), "ids"
    ) == dict.fromkeys(ids, pack_ids([1, 2]))


def test_corpus_is_encoded_and_shuffled_once(spark):
    counts_df = count_tokens(
        make_docs_df(spark, [(1, "a b"), (2, "b c")]), tokenizer_path(WORD_TOKENIZER)
    )
    counts_df.collect()
    assert "ReusedExchange" in counts_df._jdf.queryExecution().executedPlan().toString()


def test_blocks_are_deterministic_when_partition_is_recomputed_in_different_order(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.exchange.reuse", "false")

    def permute_rows(batches):
        return (
            batch.take(np.random.default_rng().permutation(len(batch)))
            for batch in batches
        )

    docs_df = make_docs_df(session, list(DOCUMENTS.items()), 1).select("doc_id", "text")
    counts_df = count_tokens(
        docs_df.mapInArrow(permute_rows, docs_df.schema), tokenizer_path(PIECE_MODEL)
    )
    assert collect_by_id(counts_df, "n_tokens") == {
        doc_id: len(piece_model().encode(text)) for doc_id, text in DOCUMENTS.items()
    }
