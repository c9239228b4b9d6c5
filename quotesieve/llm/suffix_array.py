"""Build the suffix array of one shard by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (smaller than their successor) are sorted directly. L-type suffixes (larger than their successor)
are placed by induced sorting in a single left-to-right scan of the buckets, which always visits the successor first.
"""

import numpy as np

from quotesieve.llm.arrays import is_run_start, sliding_int_view


class SuffixArray:
    """Suffix array of ``data``. ``order`` holds the suffix offsets, sorted by at least the first ``depth`` bytes.

    The data is treated as zero-padded at the end.
    """

    def __init__(self, data: np.ndarray, depth: int):
        self._data, self._depth = data, depth
        self._words = sliding_int_view(
            np.append(data, np.zeros(depth + 16, np.uint8)), ">u8"
        ).astype(np.uint64)
        is_s_type = self._smaller_than_successor()
        self.order = self._induce(
            self._sort_directly(np.flatnonzero(is_s_type)), is_s_type
        )

    def _smaller_than_successor(self) -> np.ndarray:
        """Return a mask of the S-type suffixes. The type of a run of equal bytes depends on the byte after the run."""
        run_starts = np.flatnonzero(is_run_start(self._data))
        run_values = self._data[run_starts]
        is_s_type = np.zeros(len(run_starts), bool)
        is_s_type[:-1] = run_values[:-1] < run_values[1:]
        return np.repeat(is_s_type, np.diff(run_starts, append=len(self._data)))

    def _sort_directly(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first eight bytes, then repeatedly break ties using as many more bytes as fit in a sort key."""
        positions = np.arange(len(suffixes))
        group_ids = np.zeros(len(suffixes), np.uint64)
        offset = 0
        while len(positions) and offset < self._depth:
            n_bytes = (64 - int(group_ids[-1]).bit_length()) // 8
            tied = suffixes[positions]
            keys = (
                self._words[offset:][tied] >> 64 - 8 * n_bytes
                | group_ids << 8 * n_bytes
            )
            order = np.argsort(keys)
            suffixes[positions] = tied[order]
            is_group_start = is_run_start(keys[order])
            still_tied = np.flatnonzero(
                ~(is_group_start & np.append(is_group_start[1:], True))
            )
            positions = positions[still_tied]
            group_ids = np.cumsum(is_group_start[still_tied], dtype=np.uint64)
            offset += n_bytes
        return suffixes

    def _induce(self, s_suffixes: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
        """Place the sorted S-type suffixes at their bucket tails and induce the L-type suffixes in a single scan."""
        data = self._data
        order = np.empty(len(self._data), np.int64)
        sizes = np.bincount(data, minlength=256)
        s_counts = np.bincount(data[s_suffixes], minlength=256)
        ends = np.cumsum(sizes)
        s_ends = np.cumsum(s_counts)
        starts, next_free = ends - sizes, ends - sizes
        follows_l_type = np.append(False, ~is_s_type)

        def induce_from(suffixes: np.ndarray) -> None:
            l_suffixes = suffixes.compress(follows_l_type[suffixes]) - 1
            buckets = data[l_suffixes]
            counts = np.bincount(buckets, minlength=256)
            positions = np.repeat(
                next_free - np.cumsum(counts) + counts, counts
            ) + np.arange(len(l_suffixes))
            order[positions] = l_suffixes[np.argsort(buckets, kind="stable")]
            next_free[:] += counts

        # Start with the empty suffix, which sorts first.
        induce_from(np.array([len(data)]))
        for bucket in np.flatnonzero(sizes):
            # A run of equal bytes appends to the bucket being scanned, so loop until nothing is pending.
            cursor = starts[bucket]
            while cursor < next_free[bucket]:
                pending = order[cursor : next_free[bucket]]
                cursor = next_free[bucket]
                induce_from(pending)
            order[cursor : ends[bucket]] = s_suffixes[
                s_ends[bucket] - s_counts[bucket] : s_ends[bucket]
            ]
            induce_from(order[cursor : ends[bucket]])
        return order

    def common_prefixes(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each adjacent pair of suffixes, capped at ``depth``."""
        lengths = np.full(max(len(suffixes) - 1, 0), self._depth)
        pairs = np.arange(len(lengths))
        for offset in range(0, self._depth, 8):
            words = self._words[offset:]
            differences = words[suffixes[pairs]] ^ words[suffixes[pairs + 1]]
            mismatches = np.flatnonzero(differences)
            equal_bytes = 8 - np.searchsorted(
                256 ** np.arange(8, dtype=np.uint64), differences[mismatches], "right"
            )
            lengths[pairs[mismatches]] = np.minimum(offset + equal_bytes, self._depth)
            pairs = pairs[differences == 0]
        return lengths
