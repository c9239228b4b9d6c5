"""Cross-document deduplication of line blocks using pairwise document alignment."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quotesieve.functions.logic import is_true
from quotesieve.functions.tasks import map_rows
from quotesieve.llm.corpus import select_texts
from quotesieve.llm.patience import align
from quotesieve.llm.spans import remove_spans, merge_spans
from quotesieve.llm.steps import materialize_table, working_tables
from quotesieve.operators.joins import bloom_join, lookup_join
from quotesieve.schemas import BINARY, INT, LONG, record

# One row per distinct line per document: its hash, byte size and a flattened (line number, start, end) per occurrence.
# Multi-line runs use the same schema with a null size.
_LINES_SCHEMA = record(doc_id=LONG, line=BINARY, size=INT, places=ArrayType(INT))
_SPANS_SCHEMA = record(doc_id=LONG, start=LONG, end=LONG)


class _Line(NamedTuple):
    number: int
    start: int
    end: int
    size: int
    code: int


def repeated_line_blocks(
    docs: DataFrame, min_block_bytes: int = 50, rare_documents: int = 20
) -> DataFrame:
    """``(doc_id, start, end)``: the bytes of the blocks that each document has in common with one of a smaller id.

    Lines end at line feeds, and are compared by a 128-bit hash without the white space around them. Blank lines are
    passed over. A block is a run of lines that are consecutive in both documents, with ``min_block_bytes`` in all, and
    takes the line feed after it along. The earlier document keeps its copy. Every block is covered by *seeds* that
    both have: lines of its least size, and shortest runs of lines.

    A line is rare if at most ``rare_documents`` have it. All documents that share a seed with a rare line are aligned
    by patience diff, each pair once, and aligned blocks go. An alignment keeps the order of lines, so of two blocks
    that have changed places, one may stay. A seed without a rare line is boilerplate, and says nothing about which
    documents belong together. It is aligned on its own with its place in its first holder, and goes from all others.

    Texts that are null or empty have no blocks, and repeats within one document stay. A long text is aligned whole, at
    up to thirty times its size in memory. Rows without an id are left out, rows that share one count once, other
    columns are ignored, and an empty table gives no rows.
    """
    with working_tables(docs.sparkSession, "lines") as materialize:
        hashed_lines = materialize(
            map_rows(
                select_texts(docs),
                partial(_extract_lines_and_runs, min_bytes=min_block_bytes),
                _LINES_SCHEMA,
            )
        )
        shared = materialize(_with_first_document(hashed_lines))
        seeds = materialize(_find_seeds(shared, min_block_bytes, rare_documents))
        pairs = materialize(_find_candidate_pairs(seeds.filter("has_rare_line")))
        candidate_ids = pairs.select(
            F.explode(F.array("later", "earlier")).alias("doc_id")
        )
        common_lines = _common_lines(
            pairs, bloom_join(shared.filter("size IS NOT NULL"), candidate_ids)
        )
        aligned_spans = map_rows(
            common_lines,
            partial(_find_aligned_blocks, min_bytes=min_block_bytes),
            _SPANS_SCHEMA,
        )
        boilerplate_spans = seeds.filter(
            "NOT has_rare_line AND doc_id != first_id"
        ).select(*_SPANS_SCHEMA.names)
        return materialize_table(
            merge_spans(aligned_spans.union(boilerplate_spans)), "line-blocks"
        )


def remove_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans found by :func:`repeated_line_blocks` from each document, preserving all columns."""
    return remove_spans(docs, repeated_line_blocks(docs, **options))


def shortest_runs(sizes: Sequence[int], min_bytes: int) -> set[tuple[int, int]]:
    """Return ``(first, end)`` of the minimal runs of at least ``min_bytes`` that start or end at each shorter line.

    Every line of a block either reaches ``min_bytes`` by itself or belongs to such a run within the block.
    """
    prefix_sums, runs = [0, *accumulate(sizes)], set()
    for i, size in enumerate(sizes):
        if size < min_bytes:
            runs.add((i, bisect_left(prefix_sums, prefix_sums[i] + min_bytes)))
            runs.add(
                (bisect_right(prefix_sums, prefix_sums[i + 1] - min_bytes) - 1, i + 1)
            )
    return {
        (first, end) for first, end in runs if first >= 0 and end < len(prefix_sums)
    }


def _extract_lines_and_runs(
    rows: Iterable[tuple[int, str]], min_bytes: int
) -> Iterator[tuple]:
    for doc_id, text in rows:
        data, line_positions, contents, starts, ends, start = (
            text.encode(),
            {},
            [],
            [],
            [],
            0,
        )
        for line in data.split(b"\n"):
            end = min(start + len(line) + 1, len(data))
            if content := line.strip():
                line_positions.setdefault(content, []).extend(
                    (len(contents), start, end)
                )
                contents.append(content)
                starts.append(start)
                ends.append(end)
            start = end
        digests = {
            content: xxhash.xxh3_128_digest(content) for content in line_positions
        }
        for content, positions in line_positions.items():
            yield doc_id, digests[content], len(content), positions
        sizes, run_positions = list(map(len, contents)), {}
        # Blank lines between two long lines are removed only if one block covers both, so emit such pairs as runs too.
        long_line_pairs = {
            (first, first + 2)
            for first, pair_sizes in enumerate(pairwise(sizes))
            if min(pair_sizes) >= min_bytes
        }
        for first, end in sorted(shortest_runs(sizes, min_bytes) | long_line_pairs):
            run_hash = xxhash.xxh3_128_digest(
                b"".join(map(digests.get, contents[first:end]))
            )
            run_positions.setdefault(run_hash, []).extend(
                (first, starts[first], ends[end - 1])
            )
        for run_hash, positions in run_positions.items():
            yield doc_id, run_hash, None, positions


def _with_first_document(lines: DataFrame) -> DataFrame:
    """Keep lines and runs found in multiple documents, adding ``n_documents`` and the smallest id as ``first_id``."""
    line_stats = lines.groupBy("line").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_documents")
    )
    return lookup_join(lines, line_stats.filter("n_documents > 1"), ["line"], "inner")


def _find_seeds(shared: DataFrame, min_bytes: int, rare_documents: int) -> DataFrame:
    """Return one row per occurrence of a shared seed, with its ``start``, ``end`` and ``has_rare_line`` flag."""
    is_seed = F.col("size").isNull() | (F.col("size") >= min_bytes)
    is_rare_line = F.col("size").isNotNull() & (F.col("n_documents") <= rare_documents)
    spans_expr = "transform(sequence(1, size(places) - 2, 3), n -> struct(places[n] AS start, places[n + 1] AS end))"
    occurrences = shared.filter(is_seed | is_rare_line).select(
        "*", F.inline(F.expr(spans_expr))
    )
    reverse_window = Window.partitionBy("doc_id").orderBy(F.desc("start"))
    next_rare_start = F.min(F.when(is_rare_line, F.col("start"))).over(reverse_window)
    flagged = occurrences.withColumn(
        "has_rare_line", is_true(next_rare_start < F.col("end"))
    )
    return flagged.filter(is_seed).select(
        "doc_id", "line", "first_id", "start", "end", "has_rare_line"
    )


def _find_candidate_pairs(seeds: DataFrame) -> DataFrame:
    """Return distinct ``(later, earlier)`` pairs that share a seed. Each seed must occur in only a few documents."""
    # Duplicate documents share many seeds, so deduplicate the id sets before expanding them into pairs.
    id_sets = (
        seeds.groupBy("line")
        .agg(F.sort_array(F.collect_set("doc_id")).alias("ids"))
        .select("ids")
        .distinct()
    )
    exploded = id_sets.select("ids", F.posexplode("ids").alias("n_earlier", "later"))
    return exploded.select(
        "later", F.explode(F.slice("ids", 1, F.col("n_earlier"))).alias("earlier")
    ).distinct()


def _common_lines(pairs: DataFrame, shared: DataFrame) -> DataFrame:
    """Return each pair's later id and common lines, with their sizes and positions in both documents.

    The join starts from the side with fewer lines, so a long document isn't replicated for each short match.
    """
    line_counts = shared.groupBy("doc_id").count()
    for side in ("later", "earlier"):
        pairs = lookup_join(pairs, line_counts.toDF(side, f"n_{side}"), [side], "inner")
    oriented_pairs = pairs.selectExpr(
        "if(n_later <= n_earlier, later, earlier) AS short",
        "if(n_later <= n_earlier, earlier, later) AS long",
    )
    short_doc_lines = shared.selectExpr(
        "doc_id AS short", "line", "size", "places AS short_places"
    )
    long_doc_lines = shared.selectExpr(
        "doc_id AS long", "line", "places AS long_places"
    )
    common_lines = oriented_pairs.join(short_doc_lines, "short").join(
        long_doc_lines, ["long", "line"]
    )
    line_struct = F.struct(
        "size",
        F.expr("if(short > long, short_places, long_places) AS later"),
        F.expr("if(short > long, long_places, short_places) AS earlier"),
    )
    lines_by_pair = common_lines.groupBy("short", "long").agg(
        F.collect_list(line_struct).alias("lines")
    )
    return lines_by_pair.select(F.greatest("short", "long").alias("doc_id"), "lines")


def _sorted_lines(lines: list[dict], side: str) -> list[_Line]:
    occurrences = (
        _Line(*position, line["size"], code)
        for code, line in enumerate(lines)
        for position in _triples(line[side])
    )
    return sorted(occurrences)


def _triples(values: list[int]) -> Iterator[tuple[int, int, int]]:
    return zip(values[::3], values[1::3], values[2::3], strict=True)


def _find_aligned_blocks(
    pairs: Iterable[tuple[int, list[dict]]], min_bytes: int
) -> Iterator[tuple[int, int, int]]:
    for doc_id, lines in pairs:
        earlier, later = _sorted_lines(lines, "earlier"), _sorted_lines(lines, "later")
        matches = align([line.code for line in earlier], [line.code for line in later])
        # Gaps and islands: within a block, line number minus match index is constant on both sides.
        keyed_lines = (
            ((earlier[i].number - n, later[j].number - n), later[j])
            for n, (i, j) in enumerate(matches)
        )
        for _, run in groupby(keyed_lines, itemgetter(0)):
            block = [line for _, line in run]
            if sum(line.size for line in block) >= min_bytes:
                yield doc_id, block[0].start, block[-1].end
