"""NumPy utilities for ragged arrays, stored as a flat array of values plus the start offset of each sequence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each integer sequence."""
    return np.diff(lengths_to_offsets(values)[offsets])


def counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def transform_by_group(
    ufunc: np.ufunc, values: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Reduce each group with ``ufunc`` and broadcast the result back to the group's elements."""
    order = np.argsort(groups)
    is_group_start = changes(groups[order])
    result = np.empty_like(values)
    result[order] = ufunc.reduceat(values[order], np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return result


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by the spans, which must be sorted and non-overlapping."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding each slice's last element, is at most ``limit``."""
    batch_starts = np.flatnonzero(
        changes(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, batch_starts, [*batch_starts[1:], len(sizes)])


def buffers(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an Arrow binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offset buffers. This is the inverse of ``buffers``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset, except the last seven."""
    return np.ndarray(data.size - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    uint64_view = eight_byte_view(np.concatenate([data, np.zeros(8, np.uint8)]))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO
        )

    hashes = hash_blocks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    num_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], num_blocks) + 8 * concat_ranges(
        np.ones_like(num_blocks), num_blocks
    )
    hashes[long_spans] += np.add.reduceat(
        hash_blocks(positions, np.repeat(ends[long_spans], num_blocks) - positions),
        lengths_to_offsets(num_blocks)[:-1],
    )
    return hashes


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the prefix-doubling shifts that grow a window from one element to ``width``.

    At each step, the caller combines every window with the one that many positions later.
    """
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values."""
    hashes = values.astype(np.uint64)
    multipliers = mix64(np.arange(1, 64, dtype=np.uint64)) | 1
    for step, multiplier in zip(doubling_steps(width), multipliers):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return mix64(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window."""
    for step in doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def window_ranks(symbols: np.ndarray, width: int) -> np.ndarray:
    """Rank the sliding windows of non-negative ``symbols`` lexicographically. Equal windows share a rank."""
    ranks = symbols.astype(np.int64)
    for step in doubling_steps(width):
        ranks = np.unique(
            ranks[:-step] * (ranks.max(initial=0) + 1) + ranks[step:],
            return_inverse=True,
        )[1]
    return ranks


def factorize(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode the values as zero-based integer codes, one code per distinct value."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.dictionary_encode().indices.to_numpy()
