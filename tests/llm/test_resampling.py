"""Tests for importance resampling. All texts are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotesieve.llm import resampling
from quotesieve.llm.resampling import NgramFeatures, importance_ranks, resample
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    make_docs_df,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import collect_values

COLUMNS = ("n_features", "weight", "score", "rank")


def buckets(text, features):
    return Counter(
        bucket
        for _, bucket_ids in features.buckets(text.encode())
        for bucket in bucket_ids
    )


@settings(deadline=None)
@given(
    st.text("aZ09 _@[`{\x00\x1c\x7f\x85\xa0É😀\n"),
    st.integers(1, 4),
    st.integers(1, 12),
)
def test_chained_checksums_match_full_ngram_checksums(text, max_words, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(resampling, "_STRETCH_BYTES", chunk_bytes)
        assert buckets(
            text, NgramFeatures(max_words, 2**32)
        ) == brute_force.feature_buckets(text, max_words, 2**32)


def test_ranks_match_reference_with_edge_cases_long_text_and_duplicates(spark):
    texts = (
        [generate_text(n, n % 60) for n in range(150)]
        + [generate_text(1, 25)] * 70
        + [generate_text(0, 250_000)]
    )
    input_rows, documents = make_edge_case_corpus(texts)
    target = [
        (None, generate_text(3, 40)),
        (1, generate_text(4, 40)),
        (1, generate_text(4, 40)),
        (2, None),
        (3, ""),
    ]
    ranks_df = importance_ranks(
        make_docs_df(spark, input_rows), make_docs_df(spark, target), percent=30
    )
    assert collect_by_id(ranks_df, *COLUMNS) == brute_force.importance_ranks(
        documents, [text for _, text in target], percent=30
    )
    assert {dtype for _, dtype in ranks_df.dtypes} == {"bigint"}


def test_duplicates_are_ranked_by_seed_with_ties_broken_by_lowest_id(spark):
    docs_df = spark.range(3000, numPartitions=4).selectExpr(
        "id AS doc_id", "'one two' AS text"
    )
    expected = brute_force.importance_ranks(
        dict.fromkeys(range(3000), "one two"), [], 50, min_words=2, seed=7
    )
    assert len({score for _, _, score, rank in expected.values() if rank}) < 1500
    assert (
        collect_by_id(
            importance_ranks(docs_df, docs_df.limit(0), 50, min_words=2, seed=7),
            *COLUMNS,
        )
        == expected
    )


def test_resample_selects_documents_similar_to_target_and_preserves_columns(spark):
    docs_df = make_docs_df(
        spark,
        [
            (n, generate_text(n, 50, vocabulary=30 if n % 10 == 0 else 5000))
            for n in range(200)
        ],
    )
    sample_df = resample(
        docs_df,
        make_docs_df(spark, [(0, generate_text(-1, 5000, vocabulary=30))]),
        percent=10,
    )
    assert sample_df.columns == docs_df.columns
    assert sorted(collect_values(sample_df, "doc_id")) == list(range(0, 200, 10))


def test_empty_corpus_returns_no_rows(spark):
    ranks_df = importance_ranks(
        make_docs_df(spark, []), make_docs_df(spark, [(1, "target")])
    )
    assert ranks_df.columns == ["doc_id", *COLUMNS, "n_words"] and ranks_df.isEmpty()


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="percent"):
        importance_ranks(make_docs_df(spark, []), make_docs_df(spark, []), percent=101)
    with pytest.raises(ValueError, match="at least 1"):
        NgramFeatures(max_words=0)
