"""Wavelet matrix over one shard of tokens (Claude, Navarro and Ordonez, "The wavelet matrix", 2015).

Each token is encoded as its index in the shard's alphabet. Plane 0 holds the most significant bit of every code. The
codes are then stably partitioned by that bit, zeros first, plane 1 holds their next bit, and so on. Rank maps a
position down to the next plane, and select maps it back up.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import Self

import numpy as np

from quotesieve.llm.vocabularies import TOKEN_DTYPE

# Planes are partitioned in batches of this many bits so that the index arrays fit in the CPU cache.
_BATCH_BITS = 1 << 15


def _low_bit_mask(n_bits: np.ndarray) -> np.ndarray:
    return (np.uint64(1) << n_bits.astype(np.uint64)) - np.uint64(1)


def _iter_partition_moves(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield ``(source slice, indexes within it, destination slice)`` moves that stably partition a plane by bit."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _BATCH_BITS):
        src = slice(start, start + _BATCH_BITS)
        for bit, (indexes,) in enumerate(((~bits[src]).nonzero(), bits[src].nonzero())):
            yield src, indexes, slice(
                write_offsets[bit], write_offsets[bit] + len(indexes)
            )
            write_offsets[bit] += len(indexes)


class BitPlane:
    """A bit vector of length ``size`` with vectorized rank and select."""

    def __init__(self, data: bytes, size: int):
        self.data, self.size = data, size

    @cached_property
    def _words(self) -> np.ndarray:
        return np.frombuffer(self.data.ljust(8 * (self.size // 64 + 1), b"\0"), "<u8")

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.concatenate(
            ([0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64))
        )

    @property
    def n_zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.data, np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        word_indexes = positions >> 6
        return self._ones_before[word_indexes] + np.bitwise_count(
            self._words[word_indexes] & _low_bit_mask(positions & 63)
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        word_indexes = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._words[word_indexes] if bit else ~self._words[word_indexes]
        ranks_in_word = ranks - prefix_counts[word_indexes]
        bit_offsets = np.zeros_like(word_indexes)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offsets += step * (
                np.bitwise_count(words & _low_bit_mask(bit_offsets + step))
                <= ranks_in_word
            )
        return 64 * word_indexes + bit_offsets

    def descend(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map the positions of tokens with the given bits to their positions on the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.n_zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of ``size`` tokens from the sorted ``alphabet``, stored as one plane per bit of the alphabet index."""

    def __init__(self, alphabet: np.ndarray, planes: Sequence[bytes], size: int):
        self.alphabet = alphabet
        self.planes = [BitPlane(plane, size) for plane in planes]
        self.size = size

    @classmethod
    def build(cls, tokens: np.ndarray) -> Self:
        is_present = np.zeros(int(tokens.max(initial=0)) + 1, bool)
        is_present[tokens] = True
        alphabet, planes = np.flatnonzero(is_present), []
        codes = (np.cumsum(is_present) - is_present).astype(
            np.min_scalar_type(len(alphabet))
        )[tokens]
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            bits = codes & (1 << shift) != 0
            partitioned = np.empty_like(codes)
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            for src, indexes, dst in _iter_partition_moves(bits) if shift else ():
                codes[src].take(indexes, out=partitioned[dst], mode="clip")
            codes = partitioned
        return cls(alphabet, planes, len(tokens))

    def tokens(self) -> np.ndarray:
        """Decode all tokens in their original order by inverting :meth:`build` from the last plane up."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits, partitioned = plane.bits(), codes.copy()
            for src, indexes, dst in _iter_partition_moves(bits) if shift else ():
                codes[src][indexes] = partitioned[dst]
            codes |= bits * codes.dtype.type(1 << shift)
        return self.alphabet.astype(TOKEN_DTYPE)[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def _below(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each code's first occurrence at or after its position to its index after the last plane's partition."""
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            positions = plane.descend(codes >> shift & 1, positions)
        return positions

    def rank(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each token before the corresponding position."""
        codes = np.searchsorted(self.alphabet, tokens)
        counts = self._below(codes, positions) - self._below(
            codes, np.zeros_like(positions)
        )
        return np.where(np.isin(tokens, self.alphabet), counts, 0)

    def find(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        code, (count,) = np.searchsorted(self.alphabet, token), self.rank(
            np.array([token]), np.array([self.size])
        )
        positions = self._below(code, np.array([0])) + np.arange(count)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = code >> shift & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions
