"""Tests that exact deduplication by block ID matches direct text comparison."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quotesieve.llm import exact_dedup
from quotesieve.llm.exact_dedup import drop_exact_duplicates, exact_copies
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    make_docs_df,
    make_edge_case_corpus,
    generate_text,
)

LONG_TEXT = generate_text(0, 2500)
LONG_TEXT_VARIANTS = [
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT.replace(" ", "\n\t "),
    f"{LONG_TEXT} ",
    f"{LONG_TEXT[:-1]}?",
    f"?{LONG_TEXT[1:]}",
]
GIVEN, DOCUMENTS = make_edge_case_corpus(
    [*LONG_TEXT_VARIANTS, "a b", "a\r\nb", "a\u00a0b", "A b"]
)


def test_matches_duplicates_after_whitespace_normalisation(spark):
    result_df = exact_copies(make_docs_df(spark, GIVEN))
    assert collect_by_id(
        result_df, "keep_id", "group_size", "kept"
    ) == brute_force.find_exact_duplicates(DOCUMENTS)


def test_digest_covers_full_normalised_text(spark):
    result_df = exact_copies(
        make_docs_df(spark, GIVEN), digest=lambda data: F.sha2(data, 256)
    )
    normalised = {
        doc_id: re.sub(r"[ \t-\r]+", " ", text).encode()
        for doc_id, text in DOCUMENTS.items()
    }
    assert collect_by_id(result_df, "digest") == {
        doc_id: sha256(data).hexdigest() for doc_id, data in normalised.items()
    }


def test_digest_collision_does_not_merge_distinct_texts(spark):
    result_df = exact_copies(
        make_docs_df(spark, [(1, "a"), (2, "b"), (3, "a")]),
        digest=lambda data: F.lit("same"),
    )
    assert collect_by_id(result_df, "keep_id", "digest") == {
        1: (1, "same"),
        2: (2, "same"),
        3: (1, "same"),
    }


@pytest.mark.parametrize("colliding", [False, True])
def test_block_repeated_across_partitions_gets_one_id(spark, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(exact_dedup, "_place", lambda key: F.xxhash64(key) % 2)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    # Reuse the same blocks with different counts and orders, so only block positions distinguish the texts.
    texts = (
        ["aa" * 4] * 40
        + ["aa" * n + "bb" * m for n in range(5) for m in range(3)]
        + ["bbaa", "aab", "a ", "a  "]
    )
    documents = dict(enumerate(texts))
    result_df = exact_copies(
        make_docs_df(session, list(documents.items())), normalize=None, block_bytes=2
    )
    assert collect_by_id(
        result_df, "keep_id", "group_size", "kept"
    ) == brute_force.find_exact_duplicates(documents, str)


@pytest.mark.parametrize(
    ("given", "kept"),
    [
        (
            [(4, "a b"), (2, "a  b"), (2, "a  b"), (7, None), (8, ""), (None, "c")],
            {2: "a  b", 7: None},
        ),
        ([], {}),
    ],
)
def test_keeps_first_duplicate_unchanged(spark, given, kept):
    docs = make_docs_df(spark, given)
    result_df = drop_exact_duplicates(docs)
    assert (result_df.columns, collect_by_id(result_df, "text")) == (docs.columns, kept)
