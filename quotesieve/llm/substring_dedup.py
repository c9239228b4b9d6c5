"""Exact substring deduplication: remove long repeated substrings using suffix arrays (based on Lee et al., 2022).

The suffix array of the full corpus doesn't fit in one task, and there are too many suffixes to shuffle, so the corpus
is sharded by content. Texts are split into overlapping segments of consecutive windows that share an anchor, and the
segments are partitioned by anchor. Identical windows have the same anchor, so they end up adjacent in the same suffix
array. Segments whose anchor is unique in the corpus are filtered out before the shuffle. Hashes are only used for
partitioning; matching compares the actual bytes.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.llm.anchors import AnchorRuns, iter_anchor_runs, ngram_size
from quotesieve.llm.arrays import Ragged, concat_ranges
from quotesieve.llm.corpus import BlockPlan, plan_blocks, select_texts
from quotesieve.llm.dictionary_join import (
    EncodedBlock,
    encode_count_entries,
    dictionary_join,
    merge_counted,
    sum_entry_counts,
)
from quotesieve.llm.spans import remove_spans, merge_spans
from quotesieve.llm.steps import Materializer, materialize_table, working_tables
from quotesieve.llm.suffix_array import SuffixArray
from quotesieve.llm.tasks import make_table_factory
from quotesieve.operators.joins import broadcast_if_small
from quotesieve.schemas import BINARY, INT, LONG, record

# ``start`` is the offset of ``data`` in the document, and ``depth`` is the anchor's offset in ``data``. In periodic
# text, one row represents a run of identical overlapping segments; the last starts ``echo`` bytes after the first.
_SEGMENTS_SCHEMA = record(
    key=LONG, depth=INT, data=BINARY, doc_id=LONG, start=LONG, echo=LONG
)
_REPEATS_SCHEMA = record(digest=BINARY, first=LONG, end=LONG)
# Keys with more distinct segments than this are considered skewed and are split by hashing more of their content.
_MAX_SEGMENTS_PER_KEY = 1000
# Corpus bytes covered by each shard. If all of the text is repeated, the segments are over three times this size.
_CORPUS_BYTES_PER_SHARD = 256 << 10


def repeated_spans(docs: DataFrame, window: int = 200) -> DataFrame:
    """``(doc_id, start, end)``: the longest spans of UTF-8 bytes that are covered by repeated windows.

    A window of ``window`` bytes is repeated if it also starts anywhere else, in the same document or another, with or
    without overlap. All its occurrences count, the first too. Windows never cross documents.

    A text that is null or shorter than a window has no spans; long ones are searched whole. Rows without an id are
    left out, rows that share one count once, other columns are ignored, and an empty table gives no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = select_texts(docs)
    block_plan = plan_blocks(texts)
    n_shards = math.ceil(
        block_plan.n_bytes * block_plan.count / _CORPUS_BYTES_PER_SHARD
    )
    make_repeats_table = make_table_factory(_REPEATS_SCHEMA)

    def search_shard(shard: pa.Table) -> pa.Table:
        rows, starts, ends = find_repeats_in_shard(
            Ragged.from_arrow(shard["data"]), shard["copied"].to_numpy(), window
        )
        return make_repeats_table(shard["digest"].take(rows), starts, ends)

    with working_tables(docs.sparkSession, "segments") as materialize:
        segments = _split_skewed_keys(
            _find_shared_segments(texts, block_plan, window), window, materialize
        )
        has_duplicates = (F.count("*") > 1) | (F.max("echo") > 0)
        distinct_segments = segments.groupBy("digest", "key", "data").agg(
            has_duplicates.alias("copied")
        )
        sharded = distinct_segments.withColumn("key", F.pmod("key", F.lit(n_shards)))
        repeats = segments.join(
            sharded.groupBy("key").applyInArrow(search_shard, _REPEATS_SCHEMA), "digest"
        )
        spans = repeats.selectExpr(
            "doc_id", "start + first AS start", "start + end + echo AS end"
        )
        return materialize_table(merge_spans(spans), "repeated-spans")


def remove_repeated_spans(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove :func:`repeated_spans` and any partially covered characters from the documents, preserving all columns."""
    return remove_spans(docs, repeated_spans(docs, window))


def find_repeats_in_shard(
    segments: Ragged, has_duplicates: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each run of consecutive repeated windows in deduplicated segments.

    A segment flagged in ``has_duplicates`` represents several identical segments, so all of its windows are repeated.
    """
    is_window_start = np.zeros(len(segments.values), bool)
    is_window_start[
        concat_ranges(segments.offsets[:-1], segments.sizes - window + 1)
    ] = True
    suffix_array = SuffixArray(segments.values, window)
    sorted_windows = suffix_array.order.compress(is_window_start[suffix_array.order])
    equals_next = suffix_array.common_prefixes(sorted_windows) >= window

    is_repeated = is_window_start & np.repeat(has_duplicates, segments.sizes)
    is_repeated[sorted_windows[:-1][equals_next]] = is_repeated[
        sorted_windows[1:][equals_next]
    ] = True
    continues_run = np.append(False, is_repeated) & np.append(is_repeated, False)
    continues_run[segments.offsets] = False
    first_windows = np.flatnonzero(is_repeated & ~continues_run[:-1])
    last_windows = np.flatnonzero(is_repeated & ~continues_run[1:])
    rows = np.searchsorted(segments.offsets, first_windows, "right") - 1
    return (
        rows,
        first_windows - segments.offsets[rows],
        last_windows + window - segments.offsets[rows],
    )


def _find_shared_segments(
    texts: DataFrame, block_plan: BlockPlan, window: int
) -> DataFrame:
    """Return the segments that share their anchor with at least one other segment, keyed by anchor."""
    make_segments_table = make_table_factory(_SEGMENTS_SCHEMA)

    def count_anchors(block: pa.Table) -> EncodedBlock:
        text = Ragged.from_arrow(block["text"])
        all_anchors = np.concatenate(
            [
                np.empty(0, np.uint64),
                *(runs.anchors for runs in iter_anchor_runs(text, window)),
            ]
        )
        anchors, counts = np.unique(all_anchors, return_counts=True)
        arrays = [
            block["doc_id"].to_numpy(),
            text.values,
            text.offsets,
            np.searchsorted(anchors, all_anchors),
        ]
        return EncodedBlock(anchors, encode_count_entries(anchors, counts), arrays)

    def flag_shared_anchors(entries: pa.BinaryArray, _: int) -> Ragged:
        _, anchor_indices, totals = sum_entry_counts(entries)
        return Ragged(totals[anchor_indices] > 1, np.arange(len(entries) + 1))

    def build_segments(
        arrays: list[np.ndarray], shared_flags: pa.BinaryArray
    ) -> list[pa.ChunkedArray]:
        doc_ids, data, offsets, anchor_indices = arrays
        text = Ragged(data, offsets)
        is_shared = Ragged.from_arrow(shared_flags, bool).values[anchor_indices]
        tables = [make_segments_table()]
        for runs in iter_anchor_runs(text, window):
            mask, is_shared = np.split(is_shared, [len(runs.starts)])
            segments = _extract_segments(
                text, doc_ids, AnchorRuns(*(values[mask] for values in runs)), window
            )
            tables.append(make_segments_table(*zip(*segments, strict=True)))
        return pa.concat_tables(tables).combine_chunks().columns

    return dictionary_join(
        texts,
        block_plan,
        count_anchors,
        merge_counted,
        flag_shared_anchors,
        build_segments,
        _SEGMENTS_SCHEMA,
    )


def _extract_segments(
    text: Ragged, doc_ids: np.ndarray, runs: AnchorRuns, window: int
) -> Iterator[tuple]:
    ends = runs.starts + runs.sizes + window - 1
    data = memoryview(text.values)
    contents = (
        bytes(data[start:end])
        for start, end in zip(runs.starts.tolist(), ends.tolist(), strict=True)
    )
    # Gaps and islands: contiguous runs within a text get the same island id.
    island_ids = runs.starts + runs.sizes - np.cumsum(runs.sizes)
    starts_in_text = runs.starts - text.offsets[runs.texts]
    columns = (
        runs.anchors.view(np.int64),
        runs.depths,
        doc_ids[runs.texts],
        island_ids,
        starts_in_text,
    )
    segments = zip(contents, *(values.tolist() for values in columns), strict=True)
    for (content, key, depth, doc_id, _), group in groupby(
        segments, itemgetter(slice(5))
    ):
        starts = [segment[5] for segment in group]
        yield key, depth, content, doc_id, starts[0], starts[-1] - starts[0]


def _split_skewed_keys(
    segments: DataFrame, window: int, materialize: Materializer
) -> DataFrame:
    """Split keys that have too many distinct segments and add a ``digest`` column, preserving all windows.

    An anchor in a boilerplate line can have a different context in every document. Its segments are split into
    progressively narrower bands. The loop terminates because a single-window band is keyed by its exact bytes.
    """
    unskewed_dfs, band_width = [], window
    while True:
        segments = materialize(
            segments.withColumn(
                "digest", F.substring(F.unhex(F.sha2("data", 256)), 1, 16)
            )
        )
        key_sizes = segments.groupBy("key").agg(
            F.count_distinct("digest").alias("size")
        )
        skewed_keys = materialize(
            key_sizes.filter(F.col("size") > _MAX_SEGMENTS_PER_KEY).select("key")
        )
        n_skewed = skewed_keys.count()
        if not n_skewed or band_width == 1:
            return reduce(DataFrame.union, unskewed_dfs, segments)
        skewed_keys = broadcast_if_small(skewed_keys, n_skewed)
        band_width = math.ceil(band_width / 6)
        unskewed_dfs.append(segments.join(skewed_keys, "key", "left_anti"))
        segments = _split_by_anchor_depth(
            segments.join(skewed_keys, "key", "left_semi"), window, band_width
        )


def _split_by_anchor_depth(
    segments: DataFrame, window: int, band_width: int
) -> DataFrame:
    """Split segments into bands of ``band_width`` depths, where depth is the anchor's offset within a window.

    All windows in a band contain the same substring around the anchor. That substring is hashed into the new key, so
    the key still depends only on each window's own bytes.
    """
    depth = F.col("depth")
    n_windows = F.length("data") - window + 1
    bands = F.sequence(
        F.floor((depth - n_windows + 1) / band_width), F.floor(depth / band_width)
    )
    min_depth = (F.col("band") * band_width).cast("int")
    max_depth = F.least(min_depth + band_width - 1, F.lit(window - ngram_size(window)))
    first_window = F.greatest(depth - max_depth, F.lit(0))
    last_window = F.least(depth - min_depth, n_windows - 1)
    return segments.withColumn("band", F.explode(bands)).select(
        F.xxhash64(
            "key",
            "band",
            F.substring(
                "data", depth - min_depth + 1, window - (max_depth - min_depth)
            ),
        ).alias("key"),
        (depth - first_window).alias("depth"),
        F.substring(
            "data", first_window + 1, last_window - first_window + window
        ).alias("data"),
        "doc_id",
        (F.col("start") + first_window).alias("start"),
        "echo",
    )
