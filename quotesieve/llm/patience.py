"""Patience diff: align two sequences using items that occur exactly once in each as anchors."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of ``pairs`` with strictly increasing second values, using patience sorting."""
    pile_tops, top_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _positions_by_item(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    positions = {}
    for i in range(start, end):
        positions.setdefault(items[i], []).append(i)
    return positions


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Return index pairs ``(i, j)`` with ``a[i] == b[j]``, strictly increasing in both ``i`` and ``j``.

    Matches the common prefix and suffix, anchors on items that are unique on both sides, and repeats for each gap
    between anchors. If a gap has no unique item, it falls back to pairing the n-th occurrences of each common item.
    """
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a_start, a_end, b_start, b_end = gaps.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        b_positions = _positions_by_item(b, b_start, b_end)
        common = [
            (positions, b_positions[item])
            for item, positions in _positions_by_item(a, a_start, a_end).items()
            if item in b_positions
        ]
        unique = [
            (left, right) for left, right in common if len(left) == len(right) == 1
        ]
        anchors = longest_increasing_subsequence(
            sorted(
                pair
                for position_lists in unique or common
                for pair in zip(*position_lists, strict=False)
            )
        )
        matches += anchors
        for i, j in anchors and [*anchors, (a_end, b_end)]:
            if a_start < i and b_start < j:
                gaps.append((a_start, i, b_start, j))
            a_start, b_start = i + 1, j + 1
    return sorted(matches)
