"""Align the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) over a batch of texts.

Each text is split into groups at the token boundaries shared by both tokenizers. An alignment is stored as a flat
sequence of symbols: a group's A ids, then its B ids offset by A's vocabulary size, then the next group. Alignments
of adjacent parts can be concatenated, so word alignments are cached and long texts are processed in sections.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plyhouse.llm import arrays
from plyhouse.llm.encoder import BYTE_LETTERS, ids_to_binary
from plyhouse.llm.planes import ID_TYPE
from plyhouse.llm.word_cache import WordCache

_CACHED_BYTES = 32 << 20
_SECTION_BYTES = 2 << 20
_LINKS_PER_BATCH = 1 << 20

# Groups with more links than this have their token ids deduplicated before pairing.
_SMALL_LINK_COUNT = 256

_PROBE_TEXT = (
    "It's  A\ttrial,\n\nOf 12 Words. . \x0b\x0c\r\n Grüße,\xa0 ещё раз\nIt is.  "
)


class AlignedBatch(NamedTuple):
    """Alignment results for a batch of texts.

    The rows of ``sizes`` hold per-text counts of A tokens, B tokens, groups and links. ``groups`` is formatted as
    ``a1,a2|b1;a3|b2,b3``. The token pairs for text ``i`` are ``pairs[offsets[i]:offsets[i + 1]]``, encoded as
    ``a * b_size + b`` and sorted. ``links`` holds the occurrence count of each pair.
    """

    sizes: np.ndarray
    groups: pa.Array
    pairs: np.ndarray
    links: np.ndarray
    offsets: np.ndarray


class Aligner:
    """Token aligner built from tokenizer A's JSON ``definition`` and tokenizer B's serialized ``model``.

    A space is prepended to each text for A; B adds that prefix itself.
    """

    def __init__(self, definition: str, model: bytes):
        self._a = Tokenizer.from_str(definition)
        self._b = SentencePieceProcessor(model_proto=model)
        self._a.no_padding()
        self._a.no_truncation()
        self._a.encode_special_tokens = True
        self._a_bytes, self._b_bytes = _byte_level_entries(self._a), _piece_bytes(
            self._b
        )
        self.a_size, self.b_size = len(self._a_bytes), len(self._b_bytes)
        formats = (self.a_size, ",|"), (self.b_size, ",;")
        self._spelled = pa.array(
            f"{token_id}{sep}"
            for size, seps in formats
            for token_id in range(size)
            for sep in seps
        )

        self._cache = WordCache(self._align_parts, _CACHED_BYTES)
        probe = pa.array([f" {_PROBE_TEXT}".encode()], pa.large_binary())
        no_piece_spans_words = (
            len(_words(_wrap_values(self._b_bytes, after=b"."))[0]) == self.b_size
        )
        self._by_word = no_piece_spans_words and self._align_words(probe).equals(
            self._align_parts(probe)
        )

    def align(self, texts: pa.Array) -> AlignedBatch:
        """Align a non-empty batch of binary texts.

        A text yields no tokens if it is empty or does not round-trip through both tokenizers.
        """
        sections = _wrap_values(texts, before=b" ")
        text_offsets = np.arange(len(texts) + 1)
        if self._by_word:
            sections, text_offsets = _words(sections, _SECTION_BYTES)
        text_indices = arrays.parent_indices(text_offsets)
        sizes = []
        formatted = []
        link_counts = []
        for batch in arrays.batch_slices(
            pc.binary_length(sections).to_numpy(), _SECTION_BYTES
        ):
            alignment = self._alignment(sections[batch])
            sizes.append(alignment.sizes())
            formatted.append(self._spell(alignment))
            link_counts += alignment.count_links(text_indices[batch])

        sizes, (keys, links) = np.hstack(sizes), _sum_counts_by_key(link_counts)
        is_valid, (rows, pairs) = arrays.counts(
            sizes[0] == 0, text_offsets
        ) == 0, np.divmod(keys, self.a_size * self.b_size)
        groups = pc.binary_join(
            pa.ListArray.from_arrays(
                text_offsets, pa.concat_arrays(formatted), mask=pa.array(~is_valid)
            ),
            ";",
        )
        totals = np.add.reduceat(sizes, text_offsets[:-1], axis=1) * is_valid
        pair_mask = is_valid[rows]
        offsets = np.searchsorted(rows[pair_mask], np.arange(len(text_offsets)))
        return AlignedBatch(
            totals, groups.fill_null(""), pairs[pair_mask], links[pair_mask], offsets
        )

    def _alignment(self, sections: pa.Array) -> Alignment:
        data, offsets = arrays.buffers(
            self._align_words(sections)
            if self._by_word
            else self._align_parts(sections)
        )
        return Alignment(
            data.view(ID_TYPE), offsets // ID_TYPE.itemsize, self.a_size, self.b_size
        )

    def _spell(self, alignment: Alignment) -> pa.Array:
        indices = 2 * alignment.symbols
        indices[alignment.runs[1:] - 1] += 1
        data, offsets = arrays.buffers(self._spelled.take(indices))
        return pc.ascii_rtrim(
            arrays.binary_array(data, offsets[alignment.offsets]).cast(pa.string()), ";"
        )

    def _align_words(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = _words(texts)
        data, offsets = arrays.buffers(self._cache.look_up(words))
        is_invalid = arrays.counts(np.diff(offsets) == 0, text_offsets) > 0
        return pc.if_else(
            is_invalid,
            pa.scalar(b"", pa.large_binary()),
            arrays.binary_array(data, offsets[text_offsets]),
        )

    def _align_parts(self, parts: pa.Array) -> pa.Array:
        """Return the alignment symbols for each text part.

        B always prepends a space, so its first token is dropped for parts with no leading space.
        """
        texts = [part.decode(errors="replace") for part in parts.to_pylist()]
        pieces = (
            self._b.encode([text.removeprefix(" ") for text in texts], num_threads=1)
            if texts
            else []
        )
        a = _Tokens(
            (self._a.encode(text, add_special_tokens=False).ids for text in texts),
            self._a_bytes,
        )
        b = _Tokens(
            (ids[not text.startswith(" ") :] for text, ids in zip(texts, pieces)),
            self._b_bytes,
        )
        is_valid = a.spell(parts) & b.spell(parts)
        (a_ids, a_ends), (b_ids, b_ends) = a.of(is_valid), b.of(is_valid)
        shared_boundaries = np.intersect1d(a_ends, b_ends, assume_unique=True)
        order = np.argsort(
            np.searchsorted(shared_boundaries, np.concatenate([a_ends, b_ends])),
            kind="stable",
        )
        symbols = np.concatenate([a_ids, b_ids + self.a_size])[order]
        return ids_to_binary(
            symbols, arrays.lengths_to_offsets((a.counts + b.counts) * is_valid)
        )


class Alignment:
    """Flattened token alignments for a batch of text parts.

    Part ``i`` spans ``symbols[offsets[i]:offsets[i + 1]]``. ``runs`` holds the boundaries between runs of A and B ids.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, a_size: int, b_size: int
    ):
        self.symbols = symbols
        self.offsets = offsets
        self._a_size = a_size
        self._b_size = b_size
        self.runs = np.r_[
            np.flatnonzero(arrays.changes(symbols >= a_size)), len(symbols)
        ]
        self._a_counts, self._b_counts = np.diff(self.runs).reshape(-1, 2).T
        self._first_groups = np.searchsorted(self.runs, offsets) // 2

    def sizes(self) -> np.ndarray:
        """Return per-part counts of A tokens, B tokens, groups and links, with one row per metric."""
        per_group = self._a_counts, self._b_counts, self._a_counts * self._b_counts
        n_a, n_b, n_links = (
            arrays.sums(counts, self._first_groups) for counts in per_group
        )
        return np.array([n_a, n_b, np.diff(self._first_groups), n_links])

    def count_links(self, texts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted (text, token pair) keys and their link counts in bounded batches.

        ``texts`` holds the text index of each part.
        """
        base_keys = np.repeat(
            texts * (self._a_size * self._b_size) - self._a_size,
            np.diff(self._first_groups),
        )
        a_starts, b_starts = self.runs[:-1].reshape(-1, 2).T
        is_large = self._a_counts * self._b_counts > _SMALL_LINK_COUNT
        a_counts = self._a_counts * ~is_large
        b_counts = self._b_counts
        for batch in arrays.batch_slices(a_counts * b_counts, _LINKS_PER_BATCH):
            groups = np.repeat(np.arange(batch.start, batch.stop), a_counts[batch])
            a_ids = self.symbols[arrays.concat_ranges(a_starts[batch], a_counts[batch])]
            fanout = b_counts[groups]
            keys = np.repeat(base_keys[groups] + a_ids * np.int64(self._b_size), fanout)
            keys += self.symbols[arrays.concat_ranges(b_starts[groups], fanout)]
            yield np.unique(keys, return_counts=True)
        for group in np.flatnonzero(is_large):
            start, middle, end = self.runs[2 * group : 2 * group + 3]
            (a_ids, a_freqs), (b_ids, b_freqs) = (
                np.unique(run, return_counts=True)
                for run in (self.symbols[start:middle], self.symbols[middle:end])
            )
            keys = base_keys[group] + np.add.outer(
                a_ids * np.int64(self._b_size), b_ids
            )
            yield keys.ravel(), np.outer(a_freqs, b_freqs).ravel()


class _Tokens:
    """One tokenizer's token ids and decoded bytes for a batch of text parts."""

    def __init__(self, id_lists: Iterable[list[int]], entries: pa.Array):
        id_lists = list(id_lists)
        self.counts = np.fromiter(map(len, id_lists), np.int64)
        self._ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        self._data, self._edges = arrays.buffers(entries.take(self._ids))

    def spell(self, parts: pa.Array) -> np.ndarray:
        """Check whether each part's tokens decode to exactly its original bytes."""
        decoded = arrays.binary_array(
            self._data, self._edges[arrays.lengths_to_offsets(self.counts)]
        )
        return pc.equal(decoded, parts).to_numpy(zero_copy_only=False)

    def of(self, part_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected parts' token ids and each token's end offset in their concatenated bytes."""
        token_mask = np.repeat(part_mask, self.counts)
        return self._ids[token_mask], np.cumsum(np.diff(self._edges)[token_mask])


def _sum_counts_by_key(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(np.zeros((2, 0), np.int64), *partial_counts))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(arrays.changes(keys[order]))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _byte_level_entries(tokenizer: Tokenizer) -> pa.Array:
    char_to_byte = {char: byte for byte, char in enumerate(BYTE_LETTERS.tolist())}
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return pa.array(
        (
            token.translate(char_to_byte).encode("latin-1", "replace")
            for token in tokens
        ),
        pa.large_binary(),
    )


def _piece_bytes(model: SentencePieceProcessor) -> pa.Array:
    pieces = (
        (model.id_to_piece(token_id), model.is_byte(token_id))
        for token_id in range(len(model))
    )
    decoded = (
        bytes.fromhex(piece[3:-1]) if is_byte else piece.replace("▁", " ").encode()
        for piece, is_byte in pieces
    )
    return pa.array(decoded, pa.large_binary())


def _wrap_values(values: pa.Array, before: bytes = b"", after: bytes = b"") -> pa.Array:
    before, after, separator = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    return pc.binary_join_element_wise(
        before, values.cast(pa.large_binary()), after, separator
    )


def _words(texts: pa.Array, block_size: int = 1) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or newline that starts a whitespace run; return the parts and per-text offsets.

    Never splits before a text's last byte, or after a character that shares its UTF-8 lead byte with a whitespace
    character. Only the first remaining split point in each block of ``block_size`` bytes is used.
    """
    data, byte_offsets = arrays.buffers(texts)
    splits = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    splits = splits[
        (data.take(splits - 2, mode="clip") != 0xC2)
        & (data.take(splits - 3, mode="clip") - 0xE1 > 2)
    ]
    splits = splits[np.diff(splits // block_size, prepend=0) > 0]
    is_boundary = np.zeros(len(data) + 1, bool)
    (
        is_boundary[splits],
        is_boundary[byte_offsets[1:] - 1],
        is_boundary[byte_offsets],
    ) = (True, False, True)
    boundaries = np.flatnonzero(is_boundary)
    return arrays.binary_array(data, boundaries), np.searchsorted(
        boundaries, byte_offsets
    )
