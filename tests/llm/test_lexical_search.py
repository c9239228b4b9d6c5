"""Tests for ranked lexical search. All texts are synthetic."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotesieve.llm import ranking
from quotesieve.llm.best_positions import ImpactLists, Ranking
from quotesieve.llm.lexical_search import Bm25, build_lexical_index, search
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import collect_values


def make_impact_lists(impacts, n_terms, n_docs):
    """Build impact lists from a dict mapping (term, document) to impact."""
    terms, docs = np.array(list(impacts), np.int64).reshape(-1, 2).T
    return ImpactLists(
        np.arange(n_docs),
        terms,
        docs,
        np.array(list(impacts.values()), np.int64),
        n_terms,
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 4), st.integers(0, 30)),
        st.integers(0, 4),
        max_size=120,
    ),
    st.sets(st.integers(0, 4)),
    st.integers(1, 6),
)
def test_early_termination_returns_exact_top_k_with_ties(impacts, terms, k):
    scores = Counter()
    for (term, doc), impact in impacts.items():
        scores[doc] += impact * (term in terms)
    top_k = make_impact_lists(impacts, 5, 31).search(
        np.array(sorted(terms), np.int64), k, Ranking()
    )
    assert (
        list(zip(-top_k.scores, top_k.doc_ids, strict=True))
        == sorted((-s, n) for n, s in scores.items() if s)[:k]
    )


def test_positions_seen_by_random_access_tighten_the_bound():
    """The list heads sum to 200, above the top score, but each ranks second in the other list with impact 50."""
    impacts = {(0, 0): 100, (0, 1): 50, (1, 1): 100, (1, 0): 50}
    lists = make_impact_lists(
        impacts | {(term, doc): 40 for term in (0, 1) for doc in range(2, 99)}, 2, 99
    )
    assert lists.search(np.array([0, 1]), 1, Ranking()).scores.tolist() == [150]
    assert lists.n_scored == 2


def test_top_k_from_earlier_shards_terminates_search_early():
    lists = make_impact_lists({(0, doc): 5 for doc in range(1000)}, 1, 1000)
    assert lists.search(
        np.array([0]), 1, Ranking(np.array([-1]), np.array([6]))
    ).doc_ids.tolist() == [-1]
    assert lists.n_scored == 1
    assert lists.search(
        np.array([0]), 1, Ranking(np.array([5000]), np.array([5]))
    ).doc_ids.tolist() == [0]


def run_search(index, query_rows, **options):
    queries = make_docs_df(index.sparkSession, query_rows).withColumnRenamed(
        "doc_id", "query_id"
    )
    return sorted(
        collect_values(
            search(index, queries, **options), "query_id", "rank", "doc_id", "score"
        )
    )


@pytest.fixture(scope="module")
def corpus():
    texts = [generate_text(n, n % 80, vocabulary=400) for n in range(200)]
    return make_edge_case_corpus(
        [*texts, *[generate_text(7, 30, 400)] * 100, generate_text(0, 600_000, 900)]
    )


QUERIES = dict(
    enumerate(
        [
            generate_text(7, 30, 400),
            generate_text(1, 3, 400),
            generate_text(2, 3000, 900),
            "nowhere",
            *EDGE_CASE_TEXTS,
        ]
    )
)
EDGE_CASE_QUERIES = [
    *QUERIES.items(),
    (0, QUERIES[0]),
    (1, None),
    (-1, None),
    (None, "x"),
]


def test_matches_brute_force_with_edge_cases_long_text_and_duplicates(spark, corpus):
    input_rows, documents = corpus
    actual = run_search(
        build_lexical_index(make_docs_df(spark, input_rows)), EDGE_CASE_QUERIES
    )
    assert actual == brute_force.bm25_ranking(documents, QUERIES)


def test_ranking_is_independent_of_blocks_shards_and_merge_fan_in(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(ranking, "_FAN_IN", 4)
    _, documents = corpus
    index_a, index_b = (
        build_lexical_index(make_docs_df(spark, list(documents.items())[n::2]), 2000)
        for n in (0, 1)
    )
    options = {
        "k": 7,
        "scoring": Bm25(12, 75),
        "shard_postings": 500,
        "query_block_bytes": 15_000,
    }
    expected = brute_force.bm25_ranking(documents, QUERIES, k=7, k1=12, b=75)
    assert run_search(index_a.union(index_b), EDGE_CASE_QUERIES, **options) == expected


def test_term_in_every_document_scores_zero(spark):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "if(id = 5, 'The rare', 'the') AS text"
    )
    assert [
        row[:3]
        for row in run_search(build_lexical_index(docs), [(1, "the"), (2, "THE, rare")])
    ] == [(2, 1, 5)]


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_empty_index_or_queries_return_no_rows(spark, docs, queries):
    assert run_search(build_lexical_index(make_docs_df(spark, docs)), queries) == []
