"""Compile a SentencePiece BPE vocabulary into a deterministic transducer from characters to token counts.

A state is the suffix of the input so far whose tokenisation could still change with further input. Each transition
consumes one character and emits the number of tokens it finalises. The state space is finite but too large to
enumerate, so transitions are compiled lazily and cached in a hash table.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping

import numpy as np

from plyhouse.llm.arrays import GOLDEN_RATIO

SPACE = "▁"

# The start state (no pending input) and the end-of-text symbol.
START = END = 0

# Symbols 1 to 4 represent non-mergeable characters by their token count. Mergeable characters follow.
_FIRST_MERGEABLE = 5

_EMPTY_SLOT = -1


class CountingTransducer:
    """Count tokens using ``scores``, the pieces' merge priorities. Unknown characters count as one token per byte."""

    def __init__(self, scores: Mapping[str, float], table_bits: int = 21):
        self._scores = scores
        self._stems = {
            piece[:length] for piece in scores for length in range(len(piece))
        }
        self._characters = sorted(
            {character for piece in scores if len(piece) > 1 for character in piece}
        )
        self._alphabet = _FIRST_MERGEABLE + len(self._characters)

        self.symbols = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], np.arange(sys.maxunicode + 1), "right"
        )
        self.symbols = self.symbols.astype(np.min_scalar_type(self._alphabet))
        self.symbols[[ord(piece) for piece in scores if len(piece) == 1]] = 1
        self.symbols[list(map(ord, self._characters))] = np.arange(
            _FIRST_MERGEABLE, self._alphabet
        )
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]

        pairs = {
            (ord(left), ord(right))
            for piece in scores
            for left, right in zip(piece, piece[1:])
        }
        left_symbols, right_symbols = self.symbols[
            np.array(list(pairs), np.int64).reshape(-1, 2).T
        ].astype(np.int64)
        self._joinable = left_symbols * self._alphabet + right_symbols

        self._table_bits = table_bits
        self._reset()

    def _reset(self) -> None:
        self._pending, self._states, self._boundaries = [""], {"": START}, {"": 1}
        self._clear_table()

    def _clear_table(self) -> None:
        self._keys = np.full(1 << self._table_bits, _EMPTY_SLOT)
        self._transitions = np.zeros((len(self._keys), 2), np.int32)
        self._used = 0

    @property
    def most_lanes(self) -> int:
        """The maximum number of states per ``advance`` call."""
        return len(self._keys) // 64

    def limit_memory(self) -> None:
        """Reset the caches if they have grown too large. A reset invalidates all existing state ids."""
        if len(self._boundaries) > len(self._keys) // 2:
            self._reset()

    def separates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of symbol pairs that occur in no piece. After such a pair, earlier input has no effect."""
        return ~np.isin(
            left.astype(np.int64) * self._alphabet + right, self._joinable, kind="table"
        )

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next states and emitted token counts, using an open-addressing hash table of transitions."""
        if self._used > len(self._keys) // 2:
            self._clear_table()
        keys = states * np.int64(self._alphabet) + symbols
        slots = (keys.view(np.uint64) * GOLDEN_RATIO >> (64 - self._table_bits)).view(
            np.int64
        )
        misses = np.flatnonzero(self._keys[slots] != keys)
        while len(misses):
            if len(to_insert := misses[self._keys[slots[misses]] == _EMPTY_SLOT]):
                self._keys[slots[to_insert]] = keys[to_insert]
                new_slots = np.unique(slots[to_insert])
                self._transitions[new_slots] = [
                    self._compile(key) for key in self._keys[new_slots].tolist()
                ]
                self._used += len(new_slots)
            misses = misses[self._keys[slots[misses]] != keys[misses]]
            slots[misses] = (slots[misses] + 1) % len(self._keys)
        return self._transitions.take(slots, axis=0).T

    def _compile(self, key: int) -> tuple[int, int]:
        state, symbol = divmod(key, self._alphabet)
        text = self._pending[state]
        if symbol < _FIRST_MERGEABLE:
            return START, self._token_edges(text).bit_count() - 1 + symbol
        text += self._characters[symbol - _FIRST_MERGEABLE]
        # For any continuation, a token starts at one of these positions and the prefix is tokenised independently.
        stable_boundaries = self._token_edges(text)
        for pos in range(len(text)):
            if text[pos:] in self._stems:
                stable_boundaries &= self._token_edges(text[:pos])
        pending = text[stable_boundaries.bit_length() - 1 :]
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending], stable_boundaries.bit_count() - 1

    def _token_edges(self, text: str) -> int:
        """Return a short text's token boundaries as a bitmask. The top-scoring pair merges first, leftmost on ties."""
        if (cached := self._boundaries.get(text)) is not None:
            return cached
        get_score, no_merge = self._scores.get, -math.inf
        boundaries = list(range(len(text) + 1))
        pair_scores = [
            get_score(text[pos : pos + 2], no_merge) for pos in range(len(text) - 1)
        ]
        while pair_scores and (best_score := max(pair_scores)) > no_merge:
            pos = pair_scores.index(best_score)
            del boundaries[pos + 1], pair_scores[pos]
            if pos:
                pair_scores[pos - 1] = get_score(
                    text[boundaries[pos - 1] : boundaries[pos + 1]], no_merge
                )
            if pos < len(pair_scores):
                pair_scores[pos] = get_score(
                    text[boundaries[pos] : boundaries[pos + 2]], no_merge
                )
        return self._boundaries.setdefault(
            text, sum(1 << boundary for boundary in boundaries)
        )
