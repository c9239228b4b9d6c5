"""Tests that the Jaccard join's filters keep every similar pair found by an all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotesieve.llm import jaccard_join
from quotesieve.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
    suffix_signatures,
)
from quotesieve.session import get_shared_folder
from quotesieve.sources.files import Location
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    make_docs_df,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import collect_values


def generate_near_duplicates(seed, n_words, n_copies, vocabulary):
    """Generate texts by editing a few words of earlier ones, so similarities fall on both sides of the threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, n_words, vocabulary).split()]
    for _ in range(n_copies):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words) + 1)
            replacement = generate_text(
                rng.random(), rng.randint(0, 2), vocabulary
            ).split()
            words[position : position + rng.randint(0, 2)] = replacement
        texts.append(words)
    return [" ".join(words) for words in texts]


def overlap_bound(a, b):
    signature_a, signature_b = (
        suffix_signatures(np.array(sorted(side)), np.unique([1, len(side)]))[-1]
        for side in (a, b)
    )
    return (len(a) + len(b) - np.bitwise_count(signature_a ^ signature_b).sum()) // 2


@given(st.sets(st.integers(0, 40), min_size=1), st.sets(st.integers(0, 40), min_size=1))
def test_suffix_filter_never_underestimates_overlap(a, b):
    assert len(a & b) <= overlap_bound(a, b) <= max(len(a), len(b))


def test_suffix_filter_prunes_disjoint_sets():
    assert overlap_bound(np.arange(100), np.arange(100, 200)) < 30


def test_verifies_few_candidates_when_texts_share_paragraphs(spark, monkeypatch):
    rng = random.Random(0)
    paragraphs = [generate_text(seed, 50) for seed in range(40)]
    documents = {n: " ".join(rng.sample(paragraphs, 8)) for n in range(400)}
    original_verify = jaccard_join._PrefixJoin.verify
    candidate_counts = []

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "verify", verify_spy)
    existing_names = set(Location(spark, get_shared_folder(spark)).names())
    result_df = near_duplicate_groups(make_docs_df(spark, list(documents.items())))
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force.near_duplicate_groups(documents)
    assert candidate_counts[-1] < len(documents) and sum(candidate_counts) < 20 * len(
        documents
    )
    new_names = set(Location(spark, get_shared_folder(spark)).names()) - existing_names
    assert not [
        name for name in new_names if name.startswith(("components", "jaccard"))
    ]


def test_groups_match_brute_force(spark):
    long_text = generate_text(0, 50_000)
    texts = [
        long_text,
        long_text[3000:],
        "Few Words",
        "few\twords",
        "few words more",
        "É",
        "é",
    ]
    # One pair has a Jaccard similarity of 3/4 (exactly the threshold), the other 3/5.
    texts += ["a b c d e f g h", "a b c d e f g", "q r s t u v w x", "q r s t u v w y"]
    texts += [
        text
        for seed in range(1, 7)
        for text in generate_near_duplicates(seed, 20 * seed, 40, 5000)
    ]
    input_rows, documents = make_edge_case_corpus(texts)
    result_df = near_duplicate_groups(make_docs_df(spark, input_rows))
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force.near_duplicate_groups(documents)


@pytest.mark.parametrize(("width", "percent", "vocabulary"), [(1, 75, 40), (2, 60, 12)])
def test_matches_brute_force_when_all_shingles_are_frequent(
    spark, width, percent, vocabulary
):
    texts = [
        text
        for seed in range(25)
        for text in generate_near_duplicates(seed, 4 + seed, 10, vocabulary)
    ]
    documents = dict(enumerate(texts))
    docs = make_docs_df(spark, list(documents.items()))
    expected = brute_force.near_duplicate_groups(documents, width, percent)
    assert (
        collect_by_id(
            near_duplicate_groups(docs, width, percent), "n_shingles", "component_id"
        )
        == expected
    )

    members, pairs = similar_pairs(docs, width, percent)
    similarities = brute_force.find_similar_pairs(documents, width, percent)
    set_ids = {
        b: min([b, *(a for a in range(b) if similarities.get((a, b)) == 1)])
        for b in documents
    }
    assert collect_by_id(members, "set_id") == set_ids
    expected = sorted(
        (a, b, score)
        for (a, b), score in similarities.items()
        if (set_ids[a], set_ids[b]) == (a, b)
    )
    assert (
        sorted(collect_values(pairs, "left_id", "right_id", "similarity")) == expected
    )


@pytest.mark.parametrize(
    ("given_rows", "kept"),
    [
        (
            [
                (9, generate_text(1, 99)),
                *[(4, generate_text(1, 100))] * 2,
                (5, None),
                (6, " "),
                (None, "a"),
            ],
            [4, 5, 6],
        ),
        ([], []),
    ],
)
def test_keeps_one_document_per_group(spark, given_rows, kept):
    docs = make_docs_df(spark, given_rows)
    result_df = drop_near_duplicates(docs)
    assert (result_df.columns, collect_values(result_df, "doc_id")) == (
        docs.columns,
        kept,
    )
