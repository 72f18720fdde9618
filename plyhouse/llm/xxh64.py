"""Vectorised XXH64 over byte spans. The library's per-call overhead far exceeds the cost of hashing a few words."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

from plyhouse.llm.arrays import eight_byte_view

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5

_STRIPE_BYTES = 32


def xxh64_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each span, using NumPy for spans shorter than a stripe and the ``xxhash`` library for the rest."""
    padded = np.pad(data, (0, _STRIPE_BYTES))
    lengths = ends - starts
    uint64_view = eight_byte_view(padded)
    hashes = lengths.astype(np.uint64) + seed + _P5
    for offset in (0, 8, 16):
        lanes = _rotate_left(uint64_view[starts + offset] * _P2, 31) * _P1
        hashes = np.where(
            lengths >= offset + 8, _rotate_left(hashes ^ lanes, 27) * _P1 + _P4, hashes
        )
    lanes = (uint64_view[ends - (lengths & 7)] & 0xFFFFFFFF) * _P1
    hashes = np.where(lengths & 4, _rotate_left(hashes ^ lanes, 23) * _P2 + _P3, hashes)
    for remaining in (3, 2, 1):
        lanes = padded[ends - remaining] * np.uint64(_P5)
        hashes = np.where(
            lengths & 3 >= remaining, _rotate_left(hashes ^ lanes, 11) * _P1, hashes
        )
    hashes = (hashes ^ (hashes >> 33)) * _P2
    hashes = (hashes ^ (hashes >> 29)) * _P3
    hashes ^= hashes >> 32

    long_indices = np.flatnonzero(lengths >= _STRIPE_BYTES)
    raw_bytes = data.tobytes()
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = [
        xxh64_intdigest(raw_bytes[start:end], seed) for start, end in spans
    ]
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
