"""Check the built-in queries on the sample tables against library and pure-Python reference results."""

import math
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate

import duckdb
import pytest

from quotesieve.llm import queries
from quotesieve.llm.definitions import (
    BENCHMARK_LIKE_SAMPLE_SQL,
    BENCHMARK_MATCHES_SQL,
    EXACT_DUPLICATES_SQL,
    NEAR_DUPLICATES_SQL,
)
from tests.llm import brute_force
from tests.llm.support import collect_by_id, pack_ids, library_encoder, piece_model
from tests.support import assert_same_rows, collect_values, read_table, rows

pytestmark = pytest.mark.slow


def digest(data):
    return sha256(data).hexdigest()


def run_sql(input_dir, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table().to_pylist()


@pytest.fixture(scope="module")
def documents(sample_dir):
    return {
        row["doc_id"]: row["text"] or "" for row in read_table(sample_dir, "documents")
    }


@pytest.fixture(scope="module")
def running(request, spark, sample_dir):
    """Run the selected tests' queries concurrently and yield futures. Each test must be named after its query."""
    test_names = [
        item.name for item in request.session.items if item.module is request.module
    ]

    def run_query(name):
        return rows(getattr(queries, name.removeprefix("test_"))(spark, sample_dir))

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in test_names}


@pytest.fixture
def report(request, running):
    return running[request.node.name].result()


def test_document_languages(report, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")}
    actual = collect_by_id(report, "held_out", "lang_pred", "score")
    assert {n: row[0] for n, row in actual.items()} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    correct = [
        labels[n] == language
        for n, (held_out, language, _) in actual.items()
        if held_out
    ]
    assert sum(correct) > 0.97 * len(correct)
    assert all(0 <= score <= 1 for _, _, score in actual.values())


def test_stored_token_ids(report, documents):
    ids = {
        n: [*library_encoder(queries.BYTE_TOKENIZER)(documents[n]), 2]
        for n in sorted(documents)
    }
    starts = dict(zip(ids, accumulate(map(len, ids.values()), initial=0), strict=False))
    expected = {
        n: (starts[n], len(tokens), zlib.crc32(pack_ids(tokens)))
        for n, tokens in ids.items()
    }
    assert collect_by_id(report, "start", "n_tokens", "ids_crc32") == expected


def test_near_duplicates(report, sample_dir, documents):
    assert collect_by_id(
        report, "n_shingles", "component_id"
    ) == brute_force.near_duplicate_groups(documents)
    assert_same_rows(report, run_sql(sample_dir, NEAR_DUPLICATES_SQL))


def test_repeated_substrings(report, documents):
    spans, expected = defaultdict(list), {}
    for doc_id, *span in brute_force.repeated_spans(documents):
        spans[doc_id].append(span)
    for doc_id, text in documents.items():
        size = len(text.encode())
        deduped = brute_force.remove_spans(text, spans[doc_id])
        expected[doc_id] = (
            size,
            size - len(deduped),
            len(spans[doc_id]),
            digest(deduped),
        )
    assert (
        collect_by_id(report, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_repeated_lines(report, documents):
    deduped = {
        doc_id: text.encode()
        for doc_id, text in brute_force.without_repeated_lines(documents).items()
    }
    sizes = {doc_id: len(text.encode()) for doc_id, text in documents.items()}
    expected = {
        doc_id: (size, size - len(deduped[doc_id]), digest(deduped[doc_id]))
        for doc_id, size in sizes.items()
    }
    assert collect_by_id(report, "n_bytes", "n_removed", "kept_sha256") == expected


def test_piece_round_trip(report, documents):
    ids = {
        n: piece_model().encode(text, add_bos=True, add_eos=True)
        for n, text in documents.items()
    }
    decoded = {n: piece_model().decode(tokens).encode() for n, tokens in ids.items()}
    expected = {
        n: (len(tokens), digest(pack_ids(tokens)), digest(decoded[n]))
        for n, tokens in ids.items()
    }
    assert collect_by_id(report, "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_packed_pieces(report, documents):
    ids = {
        n: [*library_encoder(queries.WORD_TOKENIZER)(text), 2]
        for n, text in documents.items()
    }
    doc_lengths, seq_lengths = Counter(), Counter()
    for piece in sorted(report, key=lambda piece: piece["offset"]):
        doc_id, start, length, checksum, doc_tokens, sequence_id, offset = (
            piece.values()
        )
        assert checksum == zlib.crc32(pack_ids(ids[doc_id][start : start + length]))
        assert (doc_tokens, offset) == (len(ids[doc_id]), seq_lengths[sequence_id])
        doc_lengths[doc_id] += length
        seq_lengths[sequence_id] += length
    assert doc_lengths == {n: len(tokens) for n, tokens in ids.items()}
    assert max(
        seq_lengths.values()
    ) == 4096 and seq_lengths.total() > 0.99 * 4096 * len(seq_lengths)


def test_exact_duplicates(report, sample_dir, documents):
    duplicates = brute_force.find_exact_duplicates(documents)
    expected = {
        n: (*duplicates[n], digest(brute_force.collapsed(text).encode()))
        for n, text in documents.items()
    }
    assert (
        collect_by_id(report, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )
    assert_same_rows(report, run_sql(sample_dir, EXACT_DUPLICATES_SQL))


def test_token_counts(report, documents):
    counts = {
        n: len(library_encoder(queries.WORD_TOKENIZER)(text))
        for n, text in documents.items()
    }
    expected = {
        n: (len(documents[n].encode()), count, count > 2048)
        for n, count in counts.items()
    }
    assert collect_by_id(report, "n_bytes", "n_tokens", "over_limit") == expected


def test_similar_embeddings(report, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(sample_dir, "embeddings")
    }
    vectors = {
        n: v
        for n, v in vectors.items()
        if v and None not in v and any(v) and all(map(math.isfinite, v))
    }
    expected = brute_force.nearest_neighbours(
        vectors, [n for n in vectors if n % 20 == 0], 20
    )
    assert (
        sorted(collect_values(report, "query_id", "rank", "vec_id", "score"))
        == expected
    )


def test_url_verdicts(report, sample_dir):
    urls = {row["page_id"]: row["url"] for row in read_table(sample_dir, "pages")}
    scores = brute_force.url_scores(urls.values(), queries.URL_RULES)
    assert sorted(row["page_id"] for row in report) == sorted(urls)
    for page_id, *actual, score, p_block in map(dict.values, report):
        host, path, rule, verdict = brute_force.match_url_rule(
            urls[page_id], queries.URL_RULES
        )
        assert actual == [
            host,
            path,
            rule,
            verdict or ("block" if p_block > 0.5 else "allow"),
        ]
        assert score == pytest.approx(scores[urls[page_id]], abs=1e-6)
    held_out = [
        row
        for row in report
        if row["rule"] and brute_force.is_held_out(urls[row["page_id"]])
    ]
    assert sum(
        (row["p_block"] > 0.5) == (row["verdict"] == "block") for row in held_out
    ) > 0.8 * len(held_out)


def test_benchmark_matches(report, sample_dir, documents):
    items = {row["item_id"]: row["text"] for row in read_table(sample_dir, "benchmark")}
    assert sorted(tuple(row.values()) for row in report) == brute_force.bm25_ranking(
        documents, items
    )
    assert_same_rows(report, run_sql(sample_dir, BENCHMARK_MATCHES_SQL))


def test_benchmark_like_sample(report, sample_dir, documents):
    expected = brute_force.importance_ranks(
        documents, collect_values(read_table(sample_dir, "benchmark"), "text")
    )
    assert collect_by_id(report, "n_features", "weight", "score", "rank") == expected
    assert_same_rows(report, run_sql(sample_dir, BENCHMARK_LIKE_SAMPLE_SQL))
