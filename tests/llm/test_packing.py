"""Tests that packing fills each window as far as the remaining pieces allow and puts each token in exactly one sequence."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotesieve.llm.packing import pack_windows, pack_documents, padded_sequences
from quotesieve.llm.queries import WORD_TOKENIZER
from quotesieve.llm.vocabularies import tokenizer_path
from tests.llm.support import (
    make_docs_df,
    pack_ids,
    library_encoder,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_same_rows, rows

CAPACITY = 256
GIVEN, DOCUMENTS = make_edge_case_corpus(
    [
        generate_text(0, 5000),
        *(generate_text(seed, 1 + seed % 90) for seed in range(400)),
    ]
)


@given(st.lists(st.integers(1, 30), max_size=40))
def test_each_window_has_minimal_slack(lengths):
    remaining = set(range(len(lengths)))
    for whole_pieces in pack_windows(lengths, 30, max_padding=30):
        window, subset_sums = [piece.document for piece in whole_pieces], {0}
        for piece in remaining:
            subset_sums |= {
                total + lengths[piece]
                for total in subset_sums
                if total + lengths[piece] <= 30
            }
        assert sum(lengths[piece] for piece in window) == max(subset_sums)
        assert Counter(window) <= Counter(remaining)
        remaining -= set(window)
    assert not remaining


def test_packs_tighter_than_first_fit_decreasing():
    assert [
        len(window) for window in pack_windows([5, 4, 3, 3, 3, 2], 10, max_padding=0)
    ] == [3, 3]


@given(st.lists(st.integers(1, 70), max_size=30), st.integers(0, 5))
def test_splits_pieces_to_stay_within_max_padding(sizes, max_padding):
    windows = list(pack_windows(sizes, 30, max_padding))
    assert all(
        30 - max_padding <= sum(piece.length for piece in window) <= 30
        for window in windows[:-1]
    )
    positions = [
        (document, start + n)
        for window in windows
        for document, start, length in window
        for n in range(length)
    ]
    assert sorted(positions) == [
        (document, n) for document, size in enumerate(sizes) for n in range(size)
    ]


def run_packing(spark, input_rows=GIVEN, n_partitions=3, **options):
    docs = make_docs_df(spark, input_rows, n_partitions)
    return pack_documents(
        docs, tokenizer_path(WORD_TOKENIZER), 2, CAPACITY, pool_bytes=60_000, **options
    )


@pytest.fixture(scope="module")
def pieces(spark):
    return rows(run_packing(spark))


def group_pieces(pieces, group_col, offset_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[group_col]].append(piece)
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece["length"] for piece in group[:-1]),
        ]
    return groups


def test_pieces_reassemble_into_documents(pieces):
    groups = group_pieces(pieces, "doc_id", "start")
    expected = {
        doc_id: pack_ids([*library_encoder(WORD_TOKENIZER)(text), 2])
        for doc_id, text in DOCUMENTS.items()
    }
    assert {
        doc_id: b"".join(piece["ids"] for piece in group)
        for doc_id, group in groups.items()
    } == expected
    assert all(
        4 * piece["doc_tokens"] == len(expected[piece["doc_id"]]) for piece in pieces
    )


def test_documents_that_fit_are_not_split_with_unlimited_padding(spark):
    groups = group_pieces(
        rows(run_packing(spark, max_padding=CAPACITY)), "doc_id", "start"
    )
    assert all(
        len(group) == -(-group[0]["doc_tokens"] // CAPACITY)
        for group in groups.values()
    )


def test_sequences_have_no_gaps_and_little_padding(pieces):
    sizes = [
        sum(piece["length"] for piece in group)
        for group in group_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(sizes) == CAPACITY
    assert sum(sizes) > 0.98 * CAPACITY * len(sizes)


def test_packing_is_independent_of_partitioning(spark, pieces):
    assert_same_rows(run_packing(spark, GIVEN[::-1], 1), pieces)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, pieces):
    expected = []
    for sequence_id, group in group_pieces(pieces, "sequence_id", "offset").items():
        lengths = [piece["length"] for piece in group]
        padding = [9] * (CAPACITY - sum(lengths)) * (sum(lengths).bit_count() > 1)
        ids = b"".join(piece["ids"] for piece in group) + pack_ids(padding)
        expected.append({"sequence_id": sequence_id, "lengths": lengths, "ids": ids})
    assert_same_rows(padded_sequences(run_packing(spark), 9, CAPACITY), expected)
    assert rows(
        padded_sequences(run_packing(spark, [(1, ""), (2, None)]), 9, CAPACITY)
    )[0]["ids"] == pack_ids([2, 2])


def test_empty_input_returns_no_rows(spark):
    assert run_packing(spark, []).count() == 0
