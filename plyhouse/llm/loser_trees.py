"""K-way merge of sorted string runs using LCP loser trees (Bingmann, Eberle and Sanders, Algorithmica 2017).

Each entry stores the length of its longest common prefix (LCP) with the string it last lost to. Two entries
compared at a node last lost to the same string, so the one with the longer LCP sorts first and no bytes need
to be read. Only equal LCPs require a string comparison, which starts after the known prefix.

Splitters range-partition the runs into lanes, each with its own tree, and NumPy vectorizes each step across all trees.
"""

from __future__ import annotations

import numpy as np

from plyhouse.llm import arrays

# Number of zero bytes required after each string so that it can be read eight bytes at a time.
PADDING = 8

_LANE_STRINGS = 96

# Entries are encoded as ``lcp << 32 | row``, so the larger value wins unless the LCPs are equal.
_ROW = (1 << 32) - 1
_EXHAUSTED = -1


def merge_runs(
    strings: np.ndarray, lcps: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the padded rows of ``strings`` and each sorted row's LCP with its predecessor.

    Rows ``run_offsets[i]:run_offsets[i + 1]`` must already be sorted, with their LCPs in ``lcps``.
    """
    trees = _LoserTrees(strings, lcps, run_offsets)
    merged = np.empty(len(strings), np.int64)
    cursors = trees.lane_offsets[:-1]
    ends = trees.lane_offsets[1:]
    roots, winners = trees.first_winners()
    while len(roots):
        merged[cursors] = winners
        is_active = cursors + 1 < ends
        roots = roots[is_active]
        cursors = cursors[is_active] + 1
        ends = ends[is_active]
        winners = trees.next_winners(roots, winners[is_active] & _ROW)
    order, merged_lcps = merged & _ROW, merged >> 32
    boundaries = trees.lane_offsets[1:-1]
    merged_lcps[boundaries] = trees.compare(
        order[boundaries - 1], order[boundaries], np.zeros_like(boundaries)
    )[0]
    return order, merged_lcps


def _lanes(strings: np.ndarray) -> np.ndarray:
    """Assign rows to lanes by regularly sampled splitters. Row numbers break ties, so duplicates can span lanes."""
    keys = strings.copy()
    keys[:, -PADDING:] = (
        np.arange(len(keys), dtype=">u8").view(np.uint8).reshape(-1, PADDING)
    )
    keys = keys.view(f"S{keys.shape[1]}").ravel()
    return np.searchsorted(np.sort(keys[::8])[:: _LANE_STRINGS // 8][1:], keys, "right")


class _LoserTrees:
    """One loser tree per lane. Node ``n`` of the tree at ``root`` is at ``root + n``; its parent is node ``n // 2``."""

    def __init__(self, strings: np.ndarray, lcps: np.ndarray, run_offsets: np.ndarray):
        self._stride = strings.shape[1]
        self._bytes = strings.reshape(-1)
        self._numbers = arrays.eight_byte_view(self._bytes)
        self._runs = arrays.parent_indices(run_offsets)
        self._height = (len(run_offsets) - 2).bit_length()

        self._lanes = _lanes(strings)
        self.lane_offsets = arrays.lengths_to_offsets(np.bincount(self._lanes))
        self._opens = arrays.changes(self._runs) | arrays.changes(self._lanes)
        self._successors = np.r_[
            np.where(self._opens, _EXHAUSTED, lcps << 32 | np.arange(len(lcps)))[1:],
            _EXHAUSTED,
        ]
        self._losers = np.full((len(self.lane_offsets) - 1) << self._height, _EXHAUSTED)

    def first_winners(self) -> tuple[np.ndarray, np.ndarray]:
        """Initialize the trees from each run's first string in each lane, and return each tree's root and winner."""
        roots = np.arange(len(self.lane_offsets) - 1) << self._height
        winners = self._losers.copy()
        run_heads = np.flatnonzero(self._opens)
        winners[roots[self._lanes[run_heads]] + self._runs[run_heads]] = run_heads
        for level in reversed(range(self._height)):
            nodes = (roots[:, None] + np.arange(1 << level, 2 << level)).ravel()
            self._losers[nodes] = winners[1::2]
            winners = self._play(nodes, winners[::2])
        return roots, winners

    def next_winners(self, roots: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Replace each winning row with the next row in its run, and replay the comparisons from leaf to root."""
        leaves = self._runs[rows] + (1 << self._height)
        winners = self._successors[rows]
        for level in range(1, self._height + 1):
            winners = self._play(roots + (leaves >> level), winners)
        return winners

    def _play(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        stored_losers = self._losers[nodes]
        winners = np.maximum(candidates, stored_losers)
        losers = np.minimum(candidates, stored_losers)
        if len(
            ties := np.flatnonzero(
                ((winners ^ losers) <= _ROW) & (losers != _EXHAUSTED)
            )
        ):
            left = winners[ties] & _ROW
            right = losers[ties] & _ROW
            known_lcps = losers[ties] >> 32
            pair_lcps, left_wins = self.compare(left, right, known_lcps)
            winner_rows = right + (left - right) * left_wins
            winners[ties], losers[ties] = (
                known_lcps << 32 | winner_rows,
                pair_lcps << 32 | (left + right - winner_rows),
            )
        self._losers[nodes] = losers
        return winners

    def compare(
        self, left: np.ndarray, right: np.ndarray, known_lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row pair's LCP and whether the left string is <= the right, skipping ``known_lcps`` bytes."""
        left = left * self._stride
        right = right * self._stride
        length = self._stride - PADDING
        lcps = known_lcps + self._equal_bytes(left + known_lcps, right + known_lcps)
        pending = np.flatnonzero(lcps == known_lcps + 8)
        while len(pending := pending[lcps[pending] < length]):
            match_lengths = self._equal_bytes(
                left[pending] + lcps[pending], right[pending] + lcps[pending]
            )
            lcps[pending] += match_lengths
            pending = pending[match_lengths == 8]
        lcps = np.minimum(lcps, length)
        return lcps, self._bytes[left + lcps] <= self._bytes[right + lcps]

    def _equal_bytes(
        self, left_offsets: np.ndarray, right_offsets: np.ndarray
    ) -> np.ndarray:
        """Count the matching leading bytes, up to eight, at each pair of offsets."""
        differences = self._numbers[left_offsets] ^ self._numbers[right_offsets]
        return np.bitwise_count(~differences & (differences - 1)) >> 3
