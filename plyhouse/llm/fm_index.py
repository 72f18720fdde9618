"""A compressed FM-index over sequences of word ids that computes matching statistics by backward search.

The index stores neither the text nor its suffix array. It stores the Burrows-Wheeler transform in a wavelet tree,
the LCP array to shorten a match that cannot be extended (Ohlebusch, Gog and Kügel, SPIRE 2010), and the rank of
each suffix's document, all bit-packed. Intervals are computed on demand from block minima. All queries are
vectorized over positions.
"""

from __future__ import annotations

import numpy as np

from plyhouse.llm import arrays

# Sentinel that terminates each indexed sequence. In a query, it represents an out-of-vocabulary word.
NO_WORD = 0

_BLOCK = 16


class WaveletTree:
    """A wavelet tree in wavelet matrix layout, with one bit vector per symbol bit.

    Rank queries use an absolute popcount every 65,536 bits and a 16-bit relative popcount every 64 bits.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_set = (symbols >> bit) & 1 == 1
            bits = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            ).view("<u8")
            prefix_counts = arrays.lengths_to_offsets(np.bitwise_count(bits))
            superblock_ranks = prefix_counts[:-1:1024].copy()
            block_ranks = (
                prefix_counts[:-1] - np.repeat(superblock_ranks, 1024)[: len(bits)]
            ).astype(np.uint16)
            self._levels.append(
                (bits, superblock_ranks, block_ranks, len(symbols) - prefix_counts[-1])
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    @property
    def nbytes(self) -> int:
        return sum(part.nbytes for level in self._levels for part in level)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self.sorted_place(symbols, positions) - self.sorted_place(
            symbols, np.zeros_like(positions)
        )

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return ``rank`` plus the number of smaller symbols (the LF mapping).

        The levels form a radix sort, so no cumulative count table is needed.
        """
        for bit, (bits, superblock_ranks, block_ranks, num_zeros) in enumerate(
            self._levels
        ):
            block = positions >> 6
            mask = ~(-1 << (positions & 63)).view(np.uint64)
            rank1 = superblock_ranks.take(block >> 10) + (
                block_ranks.take(block) + np.bitwise_count(bits.take(block) & mask)
            )
            rank0 = positions - rank1
            positions = rank0 + ((symbols >> bit) & 1) * (num_zeros + rank1 - rank0)
        return positions


class PackedIntegers:
    """A bit-packed array of integers below 2**32, using the bit width of the largest value."""

    def __init__(self, values: np.ndarray):
        self._width = max(int(values.max()).bit_length(), 1)
        value_bytes = values.astype("<u4").view(np.uint8).reshape(-1, 4)
        bits = np.unpackbits(value_bytes, axis=1, count=self._width, bitorder="little")
        self._data = np.pad(np.packbits(bits, bitorder="little"), (0, 8))
        self.nbytes = self._data.nbytes

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            arrays.eight_byte_view(self._data)[bit_offsets >> 3].view(np.int64)
            >> (bit_offsets & 7)
        ) & ((1 << self._width) - 1)


class BlockMinima:
    """Bit-packed ``values`` with a hierarchy of block minima for next and previous smaller value queries."""

    def __init__(self, values: np.ndarray):
        blocks = np.pad(values, (0, -len(values) % _BLOCK), mode="edge").reshape(
            -1, _BLOCK
        )
        self.values = PackedIntegers(blocks.ravel())
        self._above = BlockMinima(blocks.min(axis=1)) if len(blocks) > 1 else None
        self.nbytes = self.values.nbytes + (self._above.nbytes if self._above else 0)

    def nearest_below(
        self, positions: np.ndarray, thresholds: np.ndarray, step: int
    ) -> np.ndarray:
        """Find the nearest index whose value is below the threshold, starting at each position (inclusive).

        ``step`` is 1 to search forward or -1 to search backward. A matching value must exist.
        """
        nearest = self._in_block(positions, thresholds, step)
        if len(unresolved := np.flatnonzero(nearest < 0)):
            blocks = self._above.nearest_below(
                positions[unresolved] // _BLOCK + step, thresholds[unresolved], step
            )
            nearest[unresolved] = self._in_block(
                blocks * _BLOCK + (_BLOCK - 1) * (step < 0),
                thresholds[unresolved],
                step,
            )
        return nearest

    def _in_block(
        self, positions: np.ndarray, thresholds: np.ndarray, step: int
    ) -> np.ndarray:
        block_starts = positions // _BLOCK * _BLOCK
        is_below = (
            self.values[
                np.clip(
                    positions + step * np.arange(_BLOCK)[:, None],
                    block_starts,
                    block_starts + _BLOCK - 1,
                )
            ]
            < thresholds
        )
        return np.where(
            is_below.any(axis=0), positions + step * is_below.argmax(axis=0), -1
        )


class FmIndex:
    """An FM-index over sequences of positive word ids. ``ids`` holds the document id of each sequence."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, ids: np.ndarray):
        text = np.insert(words, offsets[1:], NO_WORD)
        # Matches never cross sequence boundaries, so the longest sequence bounds the suffix sort depth.
        depth = int(np.diff(offsets).max()) + 1
        suffix_array = np.argsort(
            arrays.window_ranks(np.pad(text, (0, depth - 1)), depth)
        )
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], int(text.max()) + 1)
        self._lcps = BlockMinima(_lcp_array(text, suffix_array))
        self._ids, ranks = np.unique(ids, return_inverse=True)
        # Ranks start at 1, so the trailing zero is a sentinel that terminates every search for an earlier document.
        self._ranks = BlockMinima(
            np.r_[np.repeat(ranks + 1, np.diff(offsets) + 1)[suffix_array], 0]
        )

    @property
    def nbytes(self) -> int:
        """Total size of the index in bytes."""
        return sum(
            part.nbytes
            for part in (self._transform, self._lcps, self._ids, self._ranks)
        )

    def matching_statistics(
        self, words: np.ndarray, offsets: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length, in words, from each query position in any document with a smaller id."""
        match_lengths = np.zeros(len(words), np.int64)
        positions, starts, ranks = (
            offsets[1:] - 1,
            offsets[:-1],
            np.searchsorted(self._ids, ids) + 1,
        )
        low, high, length = (
            np.zeros_like(positions),
            np.full_like(positions, self._size),
            np.zeros_like(positions),
        )
        while (active := positions >= starts).any():
            positions, starts, ranks, low, high, length = (
                x[active] for x in (positions, starts, ranks, low, high, length)
            )
            word = words[positions].astype(np.int64)
            extended_low, extended_high = self._transform.sorted_place(
                word, np.stack([low, high])
            )
            found = self._has_earlier(
                extended_low, extended_high * (word != NO_WORD), ranks
            )
            # If a match cannot be extended, fall back to its parent LCP interval and retry the same word.
            should_retry = ~found & (length > 0) & (word != NO_WORD)
            parent_intervals = self._enclosing(low[should_retry], high[should_retry])
            low, high, length = (
                extended_low * found,
                np.where(found, extended_high, self._size),
                (length + 1) * found,
            )
            low[should_retry], high[should_retry], length[should_retry] = (
                parent_intervals
            )
            match_lengths[positions] = length
            positions = positions - ~should_retry
        return match_lengths

    def _has_earlier(
        self, low: np.ndarray, high: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Check each interval for a suffix from a lower-ranked document. Most intervals have at most one suffix."""
        found = (low < high) & (self._ranks.values[low] < ranks)
        unresolved = np.flatnonzero(~found & (high - low > 1))
        found[unresolved] = (
            self._ranks.nearest_below(low[unresolved] + 1, ranks[unresolved], 1)
            < high[unresolved]
        )
        return found

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bounds and common prefix length, in words, of each interval's parent LCP interval."""
        length = np.maximum(self._lcps.values[low], self._lcps.values[high])
        starts = np.zeros_like(low)
        ends = np.full_like(high, self._size)
        non_root = np.flatnonzero(length)
        starts[non_root] = self._lcps.nearest_below(low[non_root], length[non_root], -1)
        ends[non_root] = self._lcps.nearest_below(high[non_root], length[non_root], 1)
        return starts, ends, length


def _lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Compute the longest common prefix length of each suffix and its predecessor, with a zero at both ends."""
    lcps = np.zeros(len(text) + 1, np.int32)
    rows = np.arange(1, len(text))
    previous = suffix_array[:-1]
    current = suffix_array[1:]
    while len(rows):
        matches = np.flatnonzero(
            (text[previous] == text[current]) & (text[previous] != NO_WORD)
        )
        rows = rows[matches]
        previous = previous[matches] + 1
        current = current[matches] + 1
        lcps[rows] += 1
    return lcps
