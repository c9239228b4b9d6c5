"""Tests that line deduplication removes only aligned blocks, and only from the later document."""

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotesieve.llm import line_dedup
from quotesieve.llm.line_dedup import remove_repeated_lines, shortest_runs
from quotesieve.llm.patience import align
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    make_docs_df,
    make_edge_case_corpus,
    generate_text,
)

A, B, C, D, E, F, G, H = (generate_text(seed, 15) for seed in range(8))


def run_line_dedup(spark, texts, **options):
    texts_by_id = collect_by_id(
        remove_repeated_lines(make_docs_df(spark, list(enumerate(texts))), **options),
        "text",
    )
    return [texts_by_id[doc_id] for doc_id in sorted(texts_by_id)]


@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_alignment_is_ordered_and_maximal(a, b):
    matches = align(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    for (i, j), (next_i, next_j) in zip(
        [(-1, -1), *matches], [*matches, (len(a), len(b))], strict=True
    ):
        assert i < next_i and j < next_j
        assert not set(a[i + 1 : next_i]) & set(b[j + 1 : next_j])


@given(st.permutations(range(8)))
def test_alignment_of_unique_items_is_longest_common_subsequence(items):
    lcs_length = max(
        n
        for n in range(9)
        if any(list(subseq) == sorted(subseq) for subseq in combinations(items, n))
    )
    assert len(align(range(8), items)) == lcs_length


def test_alignment_prefers_unique_item_over_repeated_items():
    assert align("u}}}", "}}}u") == [(0, 3)]


@given(st.lists(st.integers(1, 14), max_size=12))
def test_long_lines_and_shortest_runs_cover_every_block(sizes):
    runs = shortest_runs(sizes, 10) | {
        (n, n + 1) for n, size in enumerate(sizes) if size >= 10
    }
    assert all(sum(sizes[first:end]) >= 10 for first, end in runs)
    for start, stop in combinations(range(len(sizes) + 1), 2):
        covered = {
            n
            for first, end in runs
            if start <= first and end <= stop
            for n in range(first, end)
        }
        assert covered == (
            set(range(start, stop)) if sum(sizes[start:stop]) >= 10 else set()
        )


def test_removes_shared_blocks_from_later_document(spark):
    cases = [
        (f"{A}\n{B}\nshort\n{C}\n{D}", None),
        (f"{A}\n{B}\nshort\n{C}\n{D}", ""),
        (f"{E}\n  {B}\r\n\nshort\n{F}", f"{E}\n{F}"),
        # An isolated short line counts as a coincidental match, and a reordered line is not aligned.
        (f"{G}\nshort", None),
        (f"{D}\n{A}\n{B}\nend", f"{D}\nend"),
        # Blocks from two different documents, then a line repeated within a single document.
        (f"{C}\nown\n{F}", "own\n"),
        (f"{H}\n{H}", None),
    ]
    assert run_line_dedup(spark, [text for text, _ in cases]) == [
        text if expected is None else expected for text, expected in cases
    ]


def test_deduplicates_frequent_lines(spark):
    texts = [f"{A}\nown line {n}\nshort\n{B}" for n in range(60)]
    assert run_line_dedup(spark, texts, rare_documents=5) == [
        texts[0],
        *(f"own line {n}\n" for n in range(1, 60)),
    ]


@pytest.mark.parametrize("n_copies", [1, 40])
def test_removes_block_whose_lines_first_appear_scattered_or_in_separate_documents(
    spark, n_copies
):
    menu = ["Home page and news", "About the company", "Write to the editors"]
    earlier = [
        f"\n{A}\n".join(menu),
        B,
        "before",
        "after",
        "\n".join(menu),
        f"before\n{B}\nafter",
    ]
    later = [
        "\n".join([*menu, f"own {n}", "before", B, "after"]) for n in range(n_copies)
    ]
    assert run_line_dedup(spark, earlier + later) == [
        *earlier[:-1],
        "before\nafter",
        *(f"own {n}\n" for n in range(n_copies)),
    ]


def test_keeps_only_first_occurrence_of_ordered_long_lines(spark):
    rng = random.Random(0)
    lines = [generate_text(seed, 15) + "\n" for seed in range(100, 3100)]
    samples = [
        sorted(rng.sample(range(3000), size)) for size in [40] * 15 + [2000] + [40] * 15
    ]
    input_rows, documents = make_edge_case_corpus(
        ["".join(lines[n] for n in indices) for indices in samples]
    )
    seen, expected = set(), {}
    for doc_id, text in sorted(documents.items()):
        doc_lines = text.splitlines(keepends=True)
        expected[doc_id] = "".join(line for line in doc_lines if line not in seen)
        seen |= set(doc_lines) & set(lines)
    docs = make_docs_df(spark, input_rows)
    result_df = remove_repeated_lines(docs)
    assert (result_df.columns, collect_by_id(result_df, "text")) == (
        docs.columns,
        expected | {2**40: None},
    )


@pytest.mark.parametrize("n_copies", [1, 40])
def test_empties_duplicates_whose_lines_first_appear_in_different_order(
    spark, n_copies
):
    first, second, *duplicates = run_line_dedup(
        spark, [f"{A}\n{B}\n", *[f"{B}\n{A}\n"] * (1 + n_copies)]
    )
    assert first == f"{A}\n{B}\n" and second in (
        (f"{A}\n", f"{B}\n") if n_copies == 1 else ("",)
    )
    assert duplicates == [""] * n_copies


def test_removes_frequent_lines_regardless_of_order(spark):
    texts = [
        f"{B}\nown {n}\n{A}\n" if n in (57, 99) else f"{A}\nown {n}\n{B}\n"
        for n in range(100)
    ]
    actual = run_line_dedup(spark, texts, rare_documents=2)
    assert [n for n, text in enumerate(actual) if text != f"own {n}\n"] == [0]


@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_alignment_matches_recursive_reference(a, b):
    assert align(a, b) == brute_force.patience_matches(
        list(enumerate(a)), list(enumerate(b))
    )


@pytest.mark.parametrize(
    "rare_documents", [50, 150], ids=["some_lines_rare", "all_lines_rare"]
)
def test_line_dedup_matches_brute_force(spark, rare_documents):
    rng = random.Random(1)
    lines = [A, B, C, D, E, "", "", "}", *(letter * 26 for letter in "wxyz")]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(150)]
    expected = brute_force.without_repeated_lines(
        dict(enumerate(texts)), rare_documents=rare_documents
    )
    assert run_line_dedup(spark, texts, rare_documents=rare_documents) == list(
        expected.values()
    )


def test_aligns_only_logs_that_share_a_rare_line(spark, monkeypatch):
    rng = random.Random(2)
    events = [f"status of unit {n}" for n in range(8)]
    texts = [
        "\n".join([*rng.choices(events, k=100), generate_text(n // 2, 15)])
        for n in range(400)
    ]
    original_common_lines = line_dedup._common_lines
    aligned_pairs = []

    def common_lines_spy(pairs, lines):
        aligned_pairs.extend(pairs.collect())
        return original_common_lines(pairs, lines)

    monkeypatch.setattr(line_dedup, "_common_lines", common_lines_spy)
    assert run_line_dedup(spark, texts) == list(
        brute_force.without_repeated_lines(dict(enumerate(texts))).values()
    )
    assert sorted(aligned_pairs) == [(n + 1, n) for n in range(0, 400, 2)]


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []
