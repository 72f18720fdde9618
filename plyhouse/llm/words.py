"""Tokenize a batch of texts into words (whitespace-delimited) or terms (letters, digits or a unit symbol)."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plyhouse.llm.arrays import (
    binary_array,
    buffers,
    hash_spans,
    lengths_to_offsets,
    span_mask,
)

GAP, LETTER, DIGIT, SIGN, IDEOGRAPH = range(5)

_BMP_SIZE = 1 << 16


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts, split on ASCII whitespace.

    Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``, and its words have indices ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, bounds = buffers(texts)
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[bounds] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        return cls(
            data,
            bounds,
            starts,
            np.flatnonzero(is_boundary & prev_in_word),
            np.searchsorted(starts, bounds),
        )

    def array(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        words_and_gaps = binary_array(
            self.data, np.r_[0, np.column_stack([self.starts, self.ends]).ravel()]
        )
        return words_and_gaps.take(np.arange(1, len(words_and_gaps), 2))

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and the word offsets into it."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        return buffers(pc.binary_join_element_wise(self.array(), empty, space))

    def lines(self) -> Lines:
        """Return the non-blank lines. Line feed is the only line terminator."""
        newlines = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.r_[self.bounds[:-1], newlines + 1])
        ends = np.sort(np.r_[newlines, self.bounds[1:]])
        first_words = np.searchsorted(self.starts, starts)
        end_words = np.searchsorted(self.starts, ends)
        has_words = first_words < end_words
        starts, ends = starts[has_words], ends[has_words]
        text_indices = np.searchsorted(self.bounds, starts, "right") - 1
        line_numbers = np.searchsorted(newlines, starts) - np.searchsorted(
            newlines, self.bounds[text_indices]
        )
        return Lines(
            text_indices,
            line_numbers,
            starts,
            ends,
            np.r_[first_words[has_words], len(self.starts)],
        )


@dataclass(frozen=True)
class Lines:
    """Per-line arrays: text index, zero-based line number within the text, byte span and word offsets."""

    texts: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def array(self, data: np.ndarray) -> pa.Array:
        """Return the lines as an Arrow binary array."""
        return binary_array(
            data[span_mask(len(data), self.starts, self.ends)],
            lengths_to_offsets(self.ends - self.starts),
        )


@dataclass(frozen=True)
class Terms:
    """Per-term arrays: case-insensitive hash, character class, capitalisation flag and character span.

    Text ``i`` starts at character ``bounds[i]``, and its terms have indices ``offsets[i]:offsets[i + 1]``.
    ``lowered`` holds all texts in lowercase, at two bytes per character.
    """

    hashes: np.ndarray
    kinds: np.ndarray
    capitalised: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    lowered: np.ndarray

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of terms longer than ``length`` and their prefix hashes, distinct from term hashes."""
        long_indices = np.flatnonzero(self.ends - self.starts > length)
        starts = 2 * self.starts[long_indices]
        return long_indices, ~hash_spans(self.lowered, starts, starts + 2 * length)


class TermReader:
    """Tokenizes text into runs of letters, runs of digits, currency and percent signs, and single ideographs.

    Characters outside the Basic Multilingual Plane, which are mostly emoji, are treated as ideographs.
    """

    def __init__(self):
        characters = list(map(chr, range(_BMP_SIZE)))
        self._kinds = np.array(
            [*map(_classify_character, characters), IDEOGRAPH], np.uint8
        )
        self._to_lower = np.array(
            [*(ord(c.lower()[0]) - ord(c) for c in characters), 0], np.int32
        )

    def read(self, texts: Iterable[bytes]) -> Terms:
        decoded = [text.decode(errors="replace") + " " for text in texts]
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.int32)
        kinds = self._kinds.take(code_points, mode="clip")
        split_points = np.r_[
            0, np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == IDEOGRAPH)) + 1
        ]
        is_term = kinds[split_points[:-1]] != GAP
        starts = split_points[:-1][is_term]
        ends = split_points[1:][is_term]
        lower_code_points = code_points + self._to_lower.take(code_points, mode="clip")
        lowered = lower_code_points.astype("<u2").view(np.uint8)
        hashes = hash_spans(lowered, 2 * starts, 2 * ends)
        bounds = lengths_to_offsets(np.array([len(text) for text in decoded], np.int64))
        capitalised = lower_code_points[starts] != code_points[starts]
        return Terms(
            hashes,
            kinds[starts],
            capitalised,
            starts,
            ends,
            bounds,
            np.searchsorted(starts, bounds),
            lowered,
        )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category == "Sc" or character in "%°":
        return SIGN
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(category[0], GAP)
