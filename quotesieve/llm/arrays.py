"""NumPy helpers for tasks: rows of uneven length, runs of equal values, and compact arrays."""

import struct
from collections.abc import Callable, Iterable, Sequence
from functools import wraps
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

# An array's type, its bytes, and its bytes when compressed.
_ARRAY_HEADER = "<3sqq"


class Ragged:
    """Rows of uneven length in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values, self.offsets = values, offsets

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> Self:
        return cls(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))

    @classmethod
    def from_lists(cls, rows: Iterable[Sequence[int]], dtype: np.dtype) -> Self:
        """Rows from an iterator of lists, of which only one is held at a time."""
        sizes = []

        def measured(row: Sequence[int]) -> Sequence[int]:
            sizes.append(len(row))
            return row

        return cls.from_sizes(
            np.fromiter(chain.from_iterable(map(measured, rows)), dtype), sizes
        )

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
    ) -> Self:
        """The bytes of a string or binary column, read as values of ``dtype``."""
        if not len(column):
            return cls.from_sizes(np.empty(0, dtype), [])
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = (
                column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
            )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.BinaryArray:
        """Each row's bytes as one binary value."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self) -> np.ndarray:
        return np.diff(
            np.concatenate(([0], np.cumsum(self.values, dtype=np.int64)))[self.offsets]
        )

    def take(self, rows: np.ndarray) -> "Ragged":
        return Ragged.from_arrow(self.to_arrow().take(rows), self.values.dtype)

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Fewer and longer rows: row ``i`` holds the rows from ``bounds[i]`` up to ``bounds[i + 1]``."""
        return Ragged(self.values, self.offsets[bounds])

    def framed(self, before: Sequence[int] = (), after: Sequence[int] = ()) -> "Ragged":
        """The same rows, each with the given values before and after its own."""
        places = np.repeat(
            np.column_stack((self.offsets[:-1], self.offsets[1:])),
            [len(before), len(after)],
            axis=1,
        )
        values = np.insert(
            self.values, places.ravel(), np.tile([*before, *after], len(self))
        )
        return Ragged.from_sizes(values, self.sizes + len(before) + len(after))


def may_overflow(function: Callable) -> Callable:
    """The function without warnings about infinite and undefined results. NumPy's own decorator can't be pickled."""

    @wraps(function)
    def run(*arguments, **options):
        with np.errstate(over="ignore", invalid="ignore"):
            return function(*arguments, **options)

    return run


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return begins


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` consecutive integers from each ``starts[i]``, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(sizes.sum())


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    places = np.empty_like(permutation)
    places[permutation] = np.arange(len(permutation))
    return places


def sliding_int_view(data: np.ndarray | bytes, dtype: str) -> np.ndarray:
    """A view of the integer that starts at each byte of ``data``."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def hash_values(values: pa.BinaryArray) -> np.ndarray:
    """A 64-bit hash of each value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def compress(arrays: Iterable[np.ndarray]) -> bytes:
    """Arrays as one compact value. Bytes of equal significance are put side by side, where zeros cost nothing."""
    parts = []
    for array in arrays:
        planes = np.ascontiguousarray(
            array.view(np.uint8).reshape(-1, array.itemsize).T
        )
        packed = pa.compress(planes.ravel(), "zstd", asbytes=True)
        parts += [
            struct.pack(
                _ARRAY_HEADER, array.dtype.str.encode(), array.nbytes, len(packed)
            ),
            packed,
        ]
    return b"".join(parts)


def decompress(data: bytes) -> list[np.ndarray]:
    """The arrays that were given to :func:`compress`."""
    arrays, reader = [], pa.BufferReader(data)
    while header := reader.read(struct.calcsize(_ARRAY_HEADER)):
        code, n_bytes, n_packed = struct.unpack(_ARRAY_HEADER, header)
        dtype = np.dtype(code.decode())
        planes = np.frombuffer(
            pa.decompress(reader.read_buffer(n_packed), n_bytes, "zstd"), np.uint8
        )
        arrays.append(
            np.column_stack(np.split(planes, dtype.itemsize)).ravel().view(dtype)
        )
    return arrays
