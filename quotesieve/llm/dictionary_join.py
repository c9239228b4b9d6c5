"""Join every word, shingle or anchor in a corpus to a value that is computed once per distinct item.

Exploding the texts would shuffle one row per occurrence, several times the corpus size, and hot keys such as "the"
would cause skew. Instead, each block of documents is dictionary-encoded and only its dictionary is joined:

1. ``encode`` returns a block's distinct items, plus arrays recording where they occur in the block.
2. The items are grouped by hash range, so ``evaluate`` receives all entries for an item together.
3. The values are cogrouped with their block's arrays, and ``decode`` builds the block's output.

An item has one entry per block, regardless of its frequency. There are as many hash ranges as blocks, so each group is
about the size of one dictionary. Entries with the same sender and destination are batched into one message row.

With millions of blocks, even one entry per block is too much for a single group, and batching becomes ineffective.
In that case the join uses tree aggregation: blocks are assigned round-robin to cohorts, each with a few wide hash
ranges of its own. Within a cohort, ``merge`` combines all entries for an item into one, and the merged dictionary is
joined like a block's. Tiers are added until every group's fan-in is within the limit. Each item is still evaluated
once, with its corpus-wide count.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotesieve.llm.arrays import (
    Ragged,
    is_run_start,
    compress,
    decompress,
    hash_values,
    invert_permutation,
)
from quotesieve.llm.corpus import BlockPlan, iter_blocks
from quotesieve.llm.tasks import (
    group_round_robin,
    choose_partition_count,
    releasing,
    make_table_factory,
)
from quotesieve.schemas import BINARY, LONG, record

# The address column is the grouping key for both group types. Hash ranges count up from 0. Blocks count down from -1,
# with their input partition id in the upper 32 bits. The next tier treats a cohort's hash range as the block with the
# same number.
_MESSAGE_SCHEMA = record(
    address=LONG, sender=LONG, n_entries=LONG, sizes=BINARY, data=BINARY
)
_make_message_table = make_table_factory(_MESSAGE_SCHEMA)
# Multiples of the golden ratio modulo 1 form a low-discrepancy sequence, so any number of them is evenly spread.
_GOLDEN_RATIO_CONJUGATE = 0.6180339887498949
# Approximate limit on both fan-in (rows per group) and fan-out (messages per dictionary).
_MAX_SENDERS = 1 << 15


class EncodedBlock(NamedTuple):
    """A block's dictionary ``entries``, sorted by their 64-bit ``hashes``, and the ``arrays`` needed for decoding."""

    hashes: np.ndarray
    entries: Ragged
    arrays: Sequence[np.ndarray]


def dictionary_join(
    texts: DataFrame,
    block_plan: BlockPlan,
    encode: Callable[[pa.Table], EncodedBlock],
    merge: Callable[[pa.BinaryArray], EncodedBlock],
    evaluate: Callable[[pa.BinaryArray, int], Ragged],
    decode: Callable[[list[np.ndarray], pa.BinaryArray], Sequence],
    schema: StructType,
) -> DataFrame:
    """Run the encode, evaluate and decode steps over ``texts`` ``(doc_id, text)``, whose ids must be unique.

    ``evaluate(entries, range_id)`` returns one row per entry. ``decode(arrays, values)`` receives those rows in the
    order of its block's entries and returns the columns of ``schema``. ``merge`` is :func:`merge_equal` or
    :func:`merge_counted`, depending on the entry format.
    """
    make_result_table = make_table_factory(schema)
    encode, merge, evaluate, decode = map(releasing, (encode, merge, evaluate, decode))
    n_cohorts, *remaining_tiers = _cohorts_by_tier(block_plan.count)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(iter_blocks(batches, block_plan.n_bytes)):
            partition = block["partition"][0].as_py()
            address = -1 - (partition << 32 | block_index)
            slot = int(partition * _GOLDEN_RATIO_CONJUGATE * n_cohorts) + block_index
            yield from _scatter_block(
                encode(block), address, slot, n_cohorts, block_plan.count
            ).to_batches()

    def evaluate_range(messages: pa.Table) -> pa.Table:
        address = messages["address"][0].as_py()
        if address < 0:
            return _make_message_table()
        return _pack_messages(
            evaluate(_unpack_messages(messages), address),
            _bounds(messages),
            messages["sender"].to_numpy(),
            address,
        )

    def decode_block(own: pa.Table, answers: pa.Table) -> pa.Table:
        if own["address"][0].as_py() >= 0:
            return make_result_table()
        return make_result_table(
            *decode(
                decompress(own["data"][0].as_py()),
                _unpack_messages(answers.sort_by("sender")),
            )
        )

    def group_by_address(messages_df: DataFrame) -> GroupedData:
        block_id = -1 - F.col("address")
        start_slot = F.floor(
            F.shiftright(block_id, 32)
            * _GOLDEN_RATIO_CONJUGATE
            * choose_partition_count(messages_df, block_plan.count)
        )
        slot = F.when(block_id < 0, F.col("address")).otherwise(
            start_slot + block_id.bitwiseAND(0xFFFFFFFF)
        )
        return group_round_robin(messages_df, "address", slot, block_plan.count)

    def compute_responses(requests: GroupedData, tiers: Sequence[int]) -> GroupedData:
        if not tiers:
            return group_by_address(
                requests.applyInArrow(evaluate_range, _MESSAGE_SCHEMA)
            )

        def merge_and_forward(messages: pa.Table) -> pa.Table:
            address = messages["address"][0].as_py()
            if address < 0:
                return _make_message_table()
            # Sort so that the merged dictionary is deterministic across task retries.
            messages = messages.sort_by("sender")
            hashes, entries, (indices,) = merge(_unpack_messages(messages))
            merged = EncodedBlock(
                hashes,
                entries,
                [indices, _bounds(messages), messages["sender"].to_numpy()],
            )
            return _scatter_block(
                merged, -1 - address, address, tiers[0], block_plan.count
            )

        forwarded = group_by_address(
            requests.applyInArrow(merge_and_forward, _MESSAGE_SCHEMA)
        )
        return group_by_address(
            forwarded.cogroup(compute_responses(forwarded, tiers[1:])).applyInArrow(
                _route_responses, _MESSAGE_SCHEMA
            )
        )

    # Sort so that each partition's blocks are deterministic across task retries.
    sorted_df = texts.sortWithinPartitions("doc_id").withColumn(
        "partition", F.spark_partition_id()
    )
    # The evaluate and decode steps both read the full shuffle output and skip each other's groups. A filter would be
    # pushed below the shuffle, causing the corpus to be read and encoded twice.
    requests = group_by_address(sorted_df.mapInArrow(encode_partition, _MESSAGE_SCHEMA))
    return requests.cogroup(compute_responses(requests, remaining_tiers)).applyInArrow(
        decode_block, schema
    )


def merge_equal(entries: pa.BinaryArray) -> EncodedBlock:
    """Deduplicate entries that hold raw item bytes, returning the dictionary and each entry's index into it."""
    distinct = entries.dictionary_encode()
    hashes = hash_values(distinct.dictionary)
    hash_order = np.argsort(hashes)
    indices = invert_permutation(hash_order)[distinct.indices.to_numpy()]
    return EncodedBlock(
        hashes[hash_order],
        Ragged.from_arrow(distinct.dictionary.take(hash_order)),
        [indices],
    )


def merge_counted(entries: pa.BinaryArray) -> EncodedBlock:
    """Sum :func:`encode_count_entries` entries by hash, returning the dictionary and each entry's index into it."""
    hashes, indices, totals = sum_entry_counts(entries)
    return EncodedBlock(hashes, encode_count_entries(hashes, totals), [indices])


def encode_count_entries(hashes: np.ndarray, counts: np.ndarray) -> Ragged:
    """Encode items identified only by hash. Each entry is the hash followed by its count, which is omitted if 1."""
    is_repeated = counts > 1
    return Ragged.from_sizes(
        np.insert(hashes, np.flatnonzero(is_repeated) + 1, counts[is_repeated]),
        is_repeated + 1,
    )


def sum_entry_counts(
    entries: pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate :func:`encode_count_entries` output across blocks into distinct hashes, inverse indices and totals."""
    rows = Ragged.from_arrow(entries, np.uint64)
    hashes = rows.values[rows.offsets[:-1]]
    counts = np.where(rows.sizes > 1, rows.values[rows.offsets[1:] - 1], 1)
    distinct, indices = np.unique(hashes, return_inverse=True)
    return distinct, indices, np.bincount(indices, counts).astype(np.int64)


def _cohorts_by_tier(n_blocks: int) -> list[int]:
    """Return the number of cohorts in each tier, decreasing to one, with roughly equal fan-in at every tier."""
    n_tiers = next(n for n in count(1) if _MAX_SENDERS**n >= n_blocks)
    fan_in = math.ceil(n_blocks ** (1 / n_tiers))
    return [fan_in**tier for tier in reversed(range(n_tiers))]


def _scatter_block(
    block: EncodedBlock, sender: int, slot: int, n_cohorts: int, n_groups: int
) -> pa.Table:
    """Route a block's entries to the hash ranges of cohort ``slot % n_cohorts``, and its arrays back to ``sender``."""
    range_ids = (block.hashes >> 32) * math.ceil(n_groups / n_cohorts) >> 32
    starts = np.flatnonzero(is_run_start(range_ids))
    addresses = range_ids[starts] * n_cohorts + slot % n_cohorts
    messages = _pack_messages(
        block.entries, np.append(starts, len(range_ids)), addresses, sender
    )
    return pa.concat_tables(
        [
            messages,
            _make_message_table(
                [sender], [sender], [0], [b""], [compress(block.arrays)]
            ),
        ]
    )


def _route_responses(own: pa.Table, answers: pa.Table) -> pa.Table:
    """Route the values of a merged dictionary back to the senders that contributed its entries."""
    address = -1 - own["address"][0].as_py()
    if address < 0:
        return _make_message_table()
    indices, bounds, senders = decompress(own["data"][0].as_py())
    return _pack_messages(
        Ragged.from_arrow(_unpack_messages(answers.sort_by("sender")).take(indices)),
        bounds,
        senders,
        address,
    )


def _bounds(messages: pa.Table) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(messages["n_entries"])))


def _pack_messages(
    entries: Ragged, bounds: np.ndarray, addresses: np.ndarray, sender: int
) -> pa.Table:
    """Pack each slice of entries into one message row.

    Entry sizes use a variable-length encoding: zero or more bytes with value 255, followed by the remainder.
    """
    n_full, remainder = np.divmod(entries.sizes * entries.values.itemsize, 255)
    sizes = Ragged.from_sizes(
        np.full(n_full.sum() + len(n_full), 255, np.uint8), n_full + 1
    )
    sizes.values[sizes.offsets[1:] - 1] = remainder
    packed = (rows.joined(bounds).to_arrow() for rows in (sizes, entries))
    return _make_message_table(
        addresses, np.full(len(addresses), sender), np.diff(bounds), *packed
    )


def _unpack_messages(messages: pa.Table) -> pa.BinaryArray:
    sizes = Ragged.from_arrow(messages["sizes"]).values
    offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)[sizes < 255]))
    return Ragged(Ragged.from_arrow(messages["data"]).values, offsets).to_arrow()
