"""Tests for the dictionary join when the corpus has more blocks than the per-group sender limit."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quotesieve.llm import corpus
from quotesieve.llm import dictionary_join as joining
from quotesieve.llm.arrays import Ragged, hash_values
from quotesieve.llm.chunk_tables import count_tokens, encode_pieces
from quotesieve.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from quotesieve.llm.shingles import ranked_shingle_sets
from quotesieve.llm.substring_dedup import repeated_spans
from quotesieve.llm.vocabularies import tokenizer_path
from quotesieve.schemas import LONG, record
from tests.llm.support import make_docs_df

OPERATORS = {
    "pieces": lambda docs: encode_pieces(docs, tokenizer_path(PIECE_MODEL)),
    "counts": lambda docs: count_tokens(docs, tokenizer_path(WORD_TOKENIZER)),
    "shingles": lambda docs: ranked_shingle_sets(corpus.select_texts(docs), 5, 75),
    "spans": repeated_spans,
}


def text_frequencies(docs, n_docs):
    """Return each document's text frequency and the size of the group that counted it, using one block per document."""

    def encode(block):
        hashes = hash_values(block["text"].combine_chunks().cast(pa.binary()))
        entries = joining.encode_count_entries(hashes, np.ones(1, np.int64))
        return joining.EncodedBlock(hashes, entries, [block["doc_id"].to_numpy()])

    def evaluate(entries, _):
        _, item_indices, totals = joining.sum_entry_counts(entries)
        values = np.column_stack(
            (totals[item_indices], np.full(len(item_indices), len(item_indices)))
        )
        return Ragged.from_sizes(values.ravel(), [2] * len(item_indices))

    def decode(arrays, values):
        return *arrays, *np.split(Ragged.from_arrow(values, np.int64).values, 2)

    block_plan = corpus.BlockPlan(1, n_docs)
    schema = record(doc_id=LONG, frequency=LONG, group_size=LONG)
    texts = corpus.select_texts(docs)
    return joining.dictionary_join(
        texts, block_plan, encode, joining.merge_counted, evaluate, decode, schema
    )


@pytest.mark.parametrize("max_senders", [20, 7])
def test_hot_key_is_fully_counted_with_bounded_group_size(
    spark, monkeypatch, max_senders
):
    monkeypatch.setattr(joining, "_MAX_SENDERS", max_senders)
    texts = ["common" if i % 3 else f"rare {i % 211}" for i in range(300)]
    frequencies = Counter(texts)
    joined_df = text_frequencies(
        make_docs_df(spark, list(enumerate(texts))), len(texts)
    )
    actual = sorted(joined_df.collect())
    assert [row.frequency for row in actual] == [frequencies[text] for text in texts]
    assert max(row.group_size for row in actual) <= 2 * max_senders
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("MapInArrow") == 1


@pytest.mark.parametrize("n_blocks", [1, 2**15, 2**15 + 1, 35_000_000, 2**30 + 1])
def test_fan_in_is_bounded_for_any_block_count(n_blocks):
    cohorts = joining._cohorts_by_tier(n_blocks)
    assert cohorts[-1] == 1
    assert max(np.divide([n_blocks, *cohorts[:-1]], cohorts)) <= joining._MAX_SENDERS


@pytest.mark.parametrize("name", OPERATORS)
def test_tiered_aggregation_matches_direct_aggregation(spark, monkeypatch, name):
    rng = random.Random(0)
    passages = [
        " ".join(f"wörd{rng.randrange(300)}" for _ in range(40)) for _ in range(30)
    ]
    texts = [
        None,
        "",
        " ",
        "one",
        *(" ".join(rng.sample(passages, 2)) for _ in range(40)),
    ]
    docs = make_docs_df(spark, list(enumerate(texts + texts[-3:])))
    monkeypatch.setattr(corpus, "_MIN_BLOCK_BYTES", 1)
    expected = sorted(OPERATORS[name](docs).collect())
    monkeypatch.setattr(joining, "_MAX_SENDERS", 3)
    assert corpus.plan_blocks(corpus.select_texts(docs)).count > 3
    assert expected and sorted(OPERATORS[name](docs).collect()) == expected
