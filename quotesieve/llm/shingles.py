"""Build each document's set of word shingles, ordered globally by ascending document frequency."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from quotesieve.llm.arrays import (
    Ragged,
    is_run_start,
    hash_values,
    invert_permutation,
    concat_ranges,
)
from quotesieve.llm.corpus import plan_blocks
from quotesieve.llm.dictionary_join import (
    EncodedBlock,
    encode_count_entries,
    dictionary_join,
    merge_counted,
    sum_entry_counts,
)
from quotesieve.schemas import BINARY, LONG, record

SHINGLE_SETS_SCHEMA = record(
    doc_id=LONG, size=LONG, shared=ArrayType(LONG), digest=BINARY
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of low bits of a rank that hold a unique shingle id. The high bits hold the shingle's frequency class.
_NUMBER_BITS = 52
_CLASSES_PER_DOUBLING = 16


def shingle_hashes(texts: pa.ChunkedArray, width: int) -> Ragged:
    """Return a 64-bit hash for each ``width``-word shingle of each text. Texts with fewer words form one shingle.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    words = tokens.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    is_word = pc.binary_length(words.dictionary).to_numpy().astype(bool)[codes]
    n_words = Ragged(is_word, tokens.offsets.to_numpy()).sums()
    # Zero-pad short, non-empty texts so that they produce one shingle.
    n_padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    word_hashes = hash_values(words.dictionary.cast(pa.binary()))[codes[is_word]]
    padded = Ragged.from_sizes(
        np.insert(word_hashes, np.repeat(np.cumsum(n_words), n_padding), 0),
        n_words + n_padding,
    )
    hashes = np.zeros(max(len(padded.values) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes += padded.values[shift : shift + len(hashes)]
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER
    n_shingles = np.maximum(padded.sizes - width + 1, 0)
    return Ragged.from_sizes(
        hashes[concat_ranges(padded.offsets[:-1], n_shingles)], n_shingles
    )


def ranked_shingle_sets(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return one :data:`SHINGLE_SETS_SCHEMA` row per text, with shingles ranked by corpus-wide document frequency.

    Shingles unique to one document sort first and can't be in any intersection, so they count towards ``size`` but
    aren't stored. ``shared`` holds the ranks of the remaining shingles in ascending order. It is empty if they make up
    less than ``min_percent`` of the set, since the set then can't reach that similarity with any other. ``digest`` is
    only populated for sets that could have an exact duplicate.
    """
    block_plan = plan_blocks(texts)

    def build_postings(block: pa.Table) -> EncodedBlock:
        shingles = shingle_hashes(block["text"], width)
        order = np.argsort(shingles.values)
        hashes = shingles.values[order]
        is_new_hash = is_run_start(hashes)
        postings = np.sort(np.cumsum(is_new_hash) << 32 | shingles.owners()[order])
        postings = postings[is_run_start(postings)]
        hashes = hashes[is_new_hash]
        doc_counts = np.bincount(postings >> 32)[1:].astype(np.int32)
        arrays = [block["doc_id"].to_numpy(), doc_counts, postings.astype(np.int32)]
        return EncodedBlock(hashes, encode_count_entries(hashes, doc_counts), arrays)

    def assign_ranks(entries: pa.BinaryArray, hash_range: int) -> Ragged:
        _, shingle_indices, frequencies = sum_entry_counts(entries)
        is_shared = frequencies > 1
        classes = np.round(
            _CLASSES_PER_DOUBLING * np.log2(frequencies[is_shared])
        ).astype(np.int64)
        ranks = np.zeros(len(frequencies), np.int64)
        ranks[is_shared] = (
            classes << _NUMBER_BITS
            | np.arange(len(classes)) * block_plan.count + hash_range
        )
        has_rank = is_shared[shingle_indices]
        return Ragged.from_sizes(ranks[shingle_indices[has_rank]], has_rank)

    def build_sets(arrays: list[np.ndarray], encoded_ranks: pa.BinaryArray) -> tuple:
        doc_ids, doc_counts, postings = arrays
        ranks = Ragged.from_arrow(encoded_ranks, np.int64)
        is_shared = ranks.sizes > 0
        order = np.argsort(ranks.values)
        shared_postings = postings[np.repeat(is_shared, doc_counts)].astype(np.int64)
        sizes, n_shared = (
            np.bincount(docs, minlength=len(doc_ids))
            for docs in (postings, shared_postings)
        )
        is_candidate = 100 * n_shared >= min_percent * sizes
        members = np.sort(
            (
                shared_postings << 32
                | np.repeat(invert_permutation(order), doc_counts[is_shared])
            )[is_candidate[shared_postings]]
        )
        sets = Ragged.from_sizes(
            ranks.values[order][members.astype(np.int32)], n_shared * is_candidate
        )
        digests = [
            (
                hashlib.sha256(sets.values[start:end]).digest()
                if 0 < size == end - start
                else None
            )
            for size, start, end in zip(
                sizes, sets.offsets[:-1], sets.offsets[1:], strict=True
            )
        ]
        return (
            doc_ids,
            sizes,
            pa.ListArray.from_arrays(sets.offsets, sets.values),
            digests,
        )

    return dictionary_join(
        texts,
        block_plan,
        build_postings,
        merge_counted,
        assign_ranks,
        build_sets,
        SHINGLE_SETS_SCHEMA,
    )
