"""Byte-level substring deduplication with a distributed, sparse suffix array.

Only suffixes that start at anchors (see ``passages``) are sorted, comparing at most one window of bytes. Each task
sorts its suffixes and emits front-coded runs, which omit the prefix each suffix shares with the previous one.
Loser trees merge a shard's runs without comparing those prefixes again, producing its LCP array in the same pass.

Each suffix also stores the few bytes before its anchor. Two windows are equal if they start at the same offset before
their anchors, match on those bytes, and fall in the same LCP interval for the rest of their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from plyhouse.llm import arrays
from plyhouse.llm.loser_trees import PADDING, merge_runs
from plyhouse.llm.passages import (
    LOCATION_COLUMNS,
    ShardingConfig,
    Symbols,
    WindowSearch,
    build_marks,
    pack_run,
    remove_duplicate_spans,
    unpack_runs,
)

_FIELDS = [*LOCATION_COLUMNS, "anchor", "shard"]


def remove_repeated_bytes(
    documents: DataFrame, length: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    For each row, returns ``doc_id``, ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges)
    and the ``kept`` bytes, which are binary because a span can end inside a multi-byte character. Substrings are
    matched exactly against the original input and never cross document boundaries.

    Nothing is removed from null, empty or short texts. Duplicates within a document, or among rows with the same
    id, are kept. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    return remove_duplicate_spans(documents, SuffixSearch(length), sharding).toDF(
        "doc_id", "n_bytes", "n_removed", "removed_spans", "kept"
    )


@dataclass(frozen=True)
class SuffixSearch(WindowSearch):
    """Suffix array search over passages stored as rows of a zero-padded matrix, with anchors in column ``_lead``."""

    @property
    def _lead(self) -> int:
        return self.width - self.anchor_width

    def symbols(self, texts: pa.Array) -> Symbols:
        data, offsets = arrays.buffers(texts)
        return Symbols(data, offsets, data)

    def arrange(self, passages: pa.Table) -> pa.Table:
        return passages.take(_argsort_rows(self._matrix(passages)[:, self._lead :]))

    def pack(self, passages: pa.Table) -> bytes:
        matrix = self._matrix(passages)
        lcps = _neighbour_lcps(matrix[:, self._lead :])
        metadata = passages.select(_FIELDS).append_column("lcp", [lcps])
        return pack_run(metadata, matrix[self._filled(passages, lcps)])

    def merge(self, runs: list[bytes]) -> pa.Table:
        passages, matrix, order, _ = self._merged(runs)
        lengths = passages["windows"].to_numpy() + self.width - 1
        content = arrays.binary_array(
            matrix[self._filled(passages)], arrays.lengths_to_offsets(lengths)
        )
        return passages.append_column("content", content).take(order)

    def search(self, runs: list[bytes]) -> pa.Table:
        passages, matrix, order, lcps = self._merged(runs)
        candidates = np.flatnonzero(self._may_repeat(matrix, order, lcps))
        order, lcps = (
            order[candidates],
            np.minimum.reduceat(np.r_[lcps, 0], np.r_[0, candidates + 1])[:-1],
        )
        ids, anchors, window_counts = (
            passages[name].to_numpy()[order] for name in ("id", "anchor", "windows")
        )

        reversed_prefixes = np.pad(
            matrix[order, : self._lead][:, ::-1], ((0, 0), (0, 1))
        )
        prefix_order = _argsort_rows(reversed_prefixes)
        prefix_lcps = _neighbour_lcps(reversed_prefixes[prefix_order])
        prefix_ranks = np.argsort(prefix_order)

        is_duplicate = np.zeros((len(order), self._lead + 3), bool)
        for prefix_length in range(self._lead + 1):
            rows = np.flatnonzero(
                (anchors - window_counts < prefix_length) & (prefix_length <= anchors)
            )
            intervals = np.cumsum(lcps < self.width - prefix_length)[rows]
            prefix_intervals = np.cumsum(prefix_lcps < prefix_length)[
                prefix_ranks[rows]
            ]
            min_ids = arrays.transform_by_group(
                np.minimum, ids[rows], intervals * (len(order) + 1) + prefix_intervals
            )
            rows = rows[min_ids < ids[rows]]
            is_duplicate[rows, anchors[rows] - prefix_length + 1] = True
        rows, span_bounds = np.nonzero(is_duplicate[:, 1:] != is_duplicate[:, :-1])
        return build_marks(
            passages,
            order[rows[::2]],
            span_bounds[::2],
            span_bounds[1::2] - span_bounds[::2],
        )

    def _may_repeat(
        self, matrix: np.ndarray, order: np.ndarray, lcps: np.ndarray
    ) -> np.ndarray:
        """Flag duplicate candidates, which must share the last few bytes before the anchor or nearly the whole suffix."""
        n_bytes = min(8, self._lead)
        prefixes = (
            np.pad(
                matrix[order, self._lead - n_bytes : self._lead],
                ((0, 0), (0, 8 - n_bytes)),
            )
            .view(np.uint64)
            .ravel()
        )
        context_ids = arrays.factorize(
            pa.array(
                arrays.mix64(prefixes) + np.cumsum(lcps < self.anchor_width, dtype="u8")
            )
        )
        has_long_lcp = lcps > self.width - n_bytes
        return (
            (np.bincount(context_ids)[context_ids] > 1)
            | has_long_lcp
            | np.roll(has_long_lcp, -1)
        )

    def _matrix(self, passages: pa.Table) -> np.ndarray:
        data, offsets = arrays.buffers(passages["content"])
        rows = sliding_window_view(
            np.pad(data, (self._lead, self.width)), self._lead + self.width
        )
        matrix = rows[offsets[:-1] + passages["anchor"].to_numpy()]
        matrix *= self._filled(passages).view(np.uint8)
        return matrix

    def _filled(self, passages: pa.Table, lcps: np.ndarray | None = None) -> np.ndarray:
        """Return a mask of the matrix cells that hold content, excluding each suffix's first ``lcps`` bytes if given."""
        n_columns = self._lead + self.width
        prefix_masks = np.tri(n_columns + 1, n_columns, -1, bool)
        starts = self._lead - passages["anchor"].to_numpy()
        mask = prefix_masks.take(
            starts + passages["windows"].to_numpy() + self.width - 1, axis=0
        )
        mask ^= prefix_masks.take(starts, axis=0)
        if lcps is not None:
            mask &= (prefix_masks[self._lead :] == prefix_masks[self._lead]).take(
                lcps, axis=0
            )
        return mask

    def _merged(
        self, runs: list[bytes]
    ) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
        """Decode and merge the runs, returning the passages, their matrix, the suffix array and the LCP array."""
        passages, text, run_offsets = unpack_runs(runs, [*_FIELDS, "lcp"])
        lcps = passages["lcp"].to_numpy()
        matrix = np.zeros((len(passages), self._lead + self.width), np.uint8)
        matrix[self._filled(passages, lcps)] = text
        _restore_prefixes(matrix[:, self._lead :], lcps)
        suffixes = np.pad(matrix[:, self._lead :], ((0, 0), (0, PADDING)))
        return passages, matrix, *merge_runs(suffixes, lcps, run_offsets)


def _argsort_rows(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows of bytes. Presorting on the first eight bytes speeds up the slow string sort."""
    padded = np.pad(strings, ((0, 0), (0, PADDING)))
    presort_order = np.argsort(
        padded[:, :8].copy().view(">u8").ravel().astype(np.uint64)
    )
    return presort_order[
        np.argsort(
            padded.view(f"S{padded.shape[1]}").ravel()[presort_order], kind="stable"
        )
    ]


def _neighbour_lcps(strings: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[1:, :-1] = strings[1:] != strings[:-1]
    return mismatches.argmax(axis=1)


def _restore_prefixes(suffixes: np.ndarray, lcps: np.ndarray) -> None:
    """Decode front coding in place by forward-filling each omitted byte from the nearest preceding row that stores it."""
    rows = np.arange(len(lcps))
    for column in range(lcps.max(initial=0)):
        rows = rows[lcps[rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(lcps[rows - 1] > column, 0, rows - 1)
        )
        suffixes[rows, column] = suffixes[source_rows, column]
