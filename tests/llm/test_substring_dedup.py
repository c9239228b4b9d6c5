"""Tests for suffix array ordering and for finding every repeated window of a corpus across shards."""

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotesieve.llm import substring_dedup
from quotesieve.llm.anchors import iter_anchor_runs
from quotesieve.llm.arrays import Ragged
from quotesieve.llm.substring_dedup import remove_repeated_spans, repeated_spans
from quotesieve.llm.suffix_array import SuffixArray
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    make_docs_df,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import collect_values


def collect_spans(docs_df, window=200):
    return sorted(
        collect_values(repeated_spans(docs_df, window), "doc_id", "start", "end")
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"c" * 20])).map(
        b"".join
    )
    | st.binary(),
    st.sampled_from([1, 5, 8, 21, 1000]),
)
def test_suffix_array_order_and_lcp_lengths(data, depth):
    suffixes = SuffixArray(np.frombuffer(data, np.uint8), depth)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffixes.order
    ]
    assert sorted(suffixes.order) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected = [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:], strict=False)
    ]
    assert suffixes.common_prefixes(suffixes.order).tolist() == expected


def test_anchors_are_evenly_distributed_across_hash_ranges():
    data = np.frombuffer(generate_text(0, 50_000).encode(), np.uint8)
    anchors = np.concatenate(
        [
            runs.anchors
            for runs in iter_anchor_runs(Ragged.from_sizes(data, [len(data)]), 200)
        ]
    )
    assert (
        np.bincount((anchors >> 60).astype(int), minlength=16).min() > len(anchors) / 32
    )


def test_finds_all_repeated_windows(spark):
    long_text = generate_text(0, 60_000)
    passage = generate_text(1, 80)
    exact_window, too_short = (
        generate_text(seed, 60).replace("é", "e")[:size]
        for seed, size in ((2, 200), (3, 199))
    )
    split_text = generate_text(4, 50)
    texts = [
        long_text,
        long_text[59_000:61_500],
        long_text[-300:],
        f"<{passage}>",
        f"[{passage}]",
        f"{generate_text(5, 50)}|{generate_text(5, 50)}",
    ]
    texts += [
        exact_window,
        f"1{exact_window}2",
        too_short,
        f"3{too_short}4",
        f"5{too_short}6",
    ]
    texts += [split_text, split_text[:150], split_text[150:]]
    texts += [
        "a" * 200,
        "b" * 201,
        "xyz" * 30_000,
        generate_text(6, 20) * 9,
        f"{generate_text(7, 9) * 12}!{generate_text(7, 9) * 5}",
    ]
    input_rows, documents = make_edge_case_corpus(texts)
    assert collect_spans(make_docs_df(spark, input_rows)) == brute_force.repeated_spans(
        documents
    )


@pytest.mark.parametrize("window", [3, 40])
def test_custom_window_sizes(spark, window):
    documents = {
        seed: generate_text(seed, 60, vocabulary=3 if window > 3 else 5000)
        for seed in range(30)
    }
    assert collect_spans(
        make_docs_df(spark, list(documents.items())), window
    ) == brute_force.repeated_spans(documents, window)


def test_splitting_skewed_keys_preserves_all_spans(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_MAX_SEGMENTS_PER_KEY", 3)
    common = [generate_text(0, 22), generate_text(1, 45), "ab" * 120]
    documents = {
        n: f"{generate_text(100 + n % 70, 35)}{common[n % 3]}{generate_text(200 + n % 80, 35)}"
        for n in range(250)
    }
    assert collect_spans(
        make_docs_df(spark, list(documents.items()))
    ) == brute_force.repeated_spans(documents)


@pytest.mark.parametrize(
    ("given_rows", "kept"),
    [
        (
            [(1, "a-same-éz"), *[(2, "b-same-èz")] * 2, (3, None), (None, "c")],
            {1: "az", 2: "bz", 3: None},
        ),
        ([], {}),
    ],
)
def test_span_removal_yields_valid_utf8_and_preserves_columns(spark, given_rows, kept):
    docs_df = make_docs_df(spark, given_rows)
    deduped_df = remove_repeated_spans(docs_df, window=6)
    assert (deduped_df.columns, collect_by_id(deduped_df, "text")) == (
        docs_df.columns,
        kept,
    )
