"""Winnowing anchors for matching identical byte windows at any offset (Schleimer et al., 2003).

A window's anchor is its leftmost 32-byte n-gram with the minimum hash. It depends only on the window's content, and
adjacent windows usually share the same anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quotesieve.llm.arrays import Ragged, is_run_start, sliding_int_view

_MAX_NGRAM_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Windows are processed in batches small enough for their hashes to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 60_000


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that belong to the same text and share an anchor.

    Each run begins at ``starts`` and contains ``sizes`` windows. ``anchors`` holds the anchor's hash, and ``depths``
    its byte offset within the run's first window.
    """

    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    depths: np.ndarray


def ngram_size(window_size: int) -> int:
    return min(_MAX_NGRAM_BYTES, 1 << window_size.bit_length() - 1)


def _hash_ngrams(data: np.ndarray, ngram_bytes: int) -> np.ndarray:
    span = min(ngram_bytes, 8)
    hashes = sliding_int_view(data, f"<u{span}").astype(np.uint64)
    hashes *= _HASH_MULTIPLIER
    while span < ngram_bytes:
        mixed = hashes >> 31
        mixed ^= hashes
        mixed[:-span] += hashes[span:]
        hashes = mixed[:-span]
        hashes *= _HASH_MULTIPLIER
        span *= 2
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of every ``width`` consecutive hashes, ignoring the low bits, which are used for the index."""
    index_mask = np.uint64((1 << (_WINDOW_BATCH_SIZE + width).bit_length()) - 1)
    minima, span = hashes & ~index_mask, 1
    minima |= np.arange(len(hashes), dtype=np.uint64)
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & index_mask).view(np.int64)


def iter_anchor_runs(texts: Ragged, window_size: int) -> Iterator[AnchorRuns]:
    """Yield anchor runs in batches of several hundred, covering every window exactly once.

    Start offsets are relative to the concatenation of all texts.
    """
    ngram_bytes = ngram_size(window_size)
    for base in range(0, len(texts.values) - window_size + 1, _WINDOW_BATCH_SIZE):
        hashes = _hash_ngrams(
            texts.values[base : base + _WINDOW_BATCH_SIZE + window_size - 1],
            ngram_bytes,
        )
        argmins = _sliding_argmin(hashes, window_size - ngram_bytes + 1)
        # Also split runs where windows start or stop crossing a text boundary.
        bounds = (
            texts.offsets[
                slice(
                    *np.searchsorted(
                        texts.offsets, [base, base + len(argmins) + window_size]
                    )
                )
            ]
            - base
        )
        bounds = np.concatenate((bounds, bounds - window_size + 1))
        is_start = is_run_start(argmins)
        is_start[bounds[(bounds >= 0) & (bounds < len(argmins))]] = True
        starts = np.flatnonzero(is_start)
        text_indices = np.searchsorted(texts.offsets, base + starts, "right") - 1
        in_bounds = base + starts + window_size <= texts.offsets[text_indices + 1]
        sizes = np.diff(starts, append=len(argmins))[in_bounds]
        starts = starts[in_bounds]
        # Minimum hashes have leading zeros, so rehash them to distribute anchors across all hash ranges.
        anchors = hashes[argmins[starts]] * _HASH_MULTIPLIER
        yield AnchorRuns(
            text_indices[in_bounds],
            base + starts,
            sizes,
            anchors,
            argmins[starts] - starts,
        )
