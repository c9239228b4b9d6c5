"""Pack documents into training sequences using the minimum bin slack heuristic (Gupta and Ho, 1999)."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.llm.arrays import Ragged
from quotesieve.llm.corpus import BLOCK_BYTES, corpus_bytes, select_texts
from quotesieve.llm.tasks import group_round_robin, make_table_factory
from quotesieve.llm.vocabularies import TOKEN_DTYPE, Vocabulary
from quotesieve.schemas import BINARY, LONG, record

PIECES_SCHEMA = record(
    doc_id=LONG,
    start=LONG,
    length=LONG,
    ids=BINARY,
    doc_tokens=LONG,
    sequence_id=LONG,
    offset=LONG,
)


class Piece(NamedTuple):
    """A slice of ``length`` tokens beginning at ``start`` in the document at index ``document``."""

    document: int
    start: int
    length: int


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return how many of each length in ``length_counts`` to take to maximize the sum without exceeding ``capacity``.

    Uses a bitset in which bit ``s`` is set if the lengths seen so far can sum to ``s``. Equal lengths are grouped into
    bundles of 1, 2, 4 and so on (binary splitting). Stops at the first exact fit, so earlier lengths are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    exact_fit_bit = 1 << capacity
    steps = []
    for length, remaining in length_counts.items():
        bundle_size = 1
        while remaining and bundle_size * length <= capacity:
            steps.append((length, bundle_size, reachable))
            reachable |= reachable << bundle_size * length & capacity_mask
            remaining -= bundle_size
            bundle_size = min(2 * bundle_size, remaining)
        if reachable >= exact_fit_bit:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, bundle_size, reachable in reversed(steps):
        if not reachable >> total & 1:
            selected[length] += bundle_size
            total -= bundle_size * length
            if not total:
                break
    return selected


def pack_windows(
    sizes: Sequence[int], capacity: int, max_padding: int
) -> Iterator[list[Piece]]:
    """Pack documents of the given ``sizes`` into windows and yield each window's pieces.

    Each window is filled as far as the remaining pieces allow. Long pieces are placed first, since short ones fill
    gaps best. If the slack still exceeds ``max_padding``, the longest remaining piece is split to fill it.
    """
    pending_by_length = defaultdict(list)
    for doc_index, size in reversed(list(enumerate(sizes))):
        for start in reversed(range(0, size, capacity)):
            pending_by_length[min(capacity, size - start)].append((doc_index, start))

    def count_pending() -> dict[int, int]:
        return {
            length: len(pending_by_length[length])
            for length in sorted(pending_by_length, reverse=True)
            if pending_by_length[length]
        }

    def pop_piece(length: int) -> Piece:
        length_counts[length] -= 1
        if not length_counts[length]:
            del length_counts[length]
        return Piece(*pending_by_length[length].pop(), length)

    length_counts = count_pending()
    while length_counts:
        lengths = sorted(
            solve_subset_sum(length_counts, capacity).elements(), reverse=True
        )
        window = list(map(pop_piece, lengths))
        slack = capacity - sum(lengths)
        if length_counts and slack > max_padding:
            doc_index, start, length = pop_piece(next(iter(length_counts)))
            window.append(Piece(doc_index, start, slack))
            pending_by_length[length - slack].append((doc_index, start + slack))
            length_counts = count_pending()
        yield window


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: int = 8,
    pool_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece (see :data:`PIECES_SCHEMA`): ``length`` tokens from position ``start`` of a document with
    ``doc_tokens`` tokens, placed at ``offset`` in a sequence with no gaps. Documents longer than ``capacity`` are split
    into full sequences and a remainder. Others are split only if no combination of whole pieces leaves at most
    ``max_padding`` free. Documents are hash-partitioned by id into pools of about ``pool_bytes`` of text and packed in
    parallel, so the result is independent of the input partitioning. Sequence ids are unique but not consecutive.

    A null or empty text yields one piece containing only ``end_id``. Among pieces of equal length, the smaller document
    id is placed first. Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored, and
    empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = select_texts(docs)
    n_pools = max(1, math.ceil(corpus_bytes(texts) / pool_bytes))
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)
    make_pieces_table = make_table_factory(PIECES_SCHEMA)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("doc_id")
        token_ids = vocabulary.load().encode(pool["text"]).framed(after=[end_id])
        placements = sorted(
            (*piece, window_index, offset)
            for window_index, window in enumerate(
                pack_windows(token_ids.sizes.tolist(), capacity, max_padding)
            )
            for piece, offset in zip(
                window,
                accumulate((piece.length for piece in window), initial=0),
                strict=False,
            )
        )
        doc_indices, starts, lengths, window_indices, offsets = np.array(placements).T
        doc_ids = pool["doc_id"].to_numpy()[doc_indices]
        sequence_ids = window_indices * n_pools + pool["pool"][0].as_py()
        piece_tokens = Ragged.from_sizes(token_ids.values, lengths).to_arrow()
        return make_pieces_table(
            doc_ids,
            starts,
            lengths,
            piece_tokens,
            token_ids.sizes[doc_indices],
            sequence_ids,
            offsets,
        )

    pooled = texts.withColumn("pool", F.pmod(F.xxhash64("doc_id"), F.lit(n_pools)))
    return group_round_robin(pooled, "pool", F.col("pool"), n_pools).applyInArrow(
        pack_pool, PIECES_SCHEMA
    )


def padded_sequences(pieces: DataFrame, pad_id: int, capacity: int = 4096) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into ``(sequence_id, lengths, ids)``, ordered by offset.

    Sequences are padded to ``capacity``, except those whose length is a power of two, which can be batched as is.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_ids = F.rpad(
        token_ids,
        capacity * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    token_ids = F.when(F.bit_count("n_tokens") == 1, token_ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id", F.col("pieces.length").alias("lengths"), token_ids.alias("ids")
    )
