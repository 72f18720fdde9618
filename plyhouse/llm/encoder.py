"""Encode texts as token ids with the ``tokenizers`` library, caching the ids of each distinct word where possible."""

from __future__ import annotations

from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plyhouse.llm import arrays
from plyhouse.llm.planes import ID_TYPE
from plyhouse.llm.word_cache import WordCache
from plyhouse.llm.words import Words

_CACHED_BYTES = 16 << 20

# Words made up only of lowercase Latin-1 and Russian letters need no normalization or pre-tokenization.
_PLAIN_WORD = "^[a-zß-öø-ÿа-я]+$"

# A byte-level vocabulary maps non-printable Latin-1 bytes to code points starting at 256.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = np.arange(256, dtype="<u2")
BYTE_LETTERS[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))

_PROBE_TEXT = " It's  A\ttrial,\n\nOf 12 Words. . \x0b\x0c\r\n Grüße, ещё раз, It is. "


class Encoder:
    """Produces exactly the same ids as the tokenizer defined by ``tokenizer_json``, without adding special tokens.

    If the tokenizer marks word endings and a probe shows that it ignores case and whitespace, ids are cached per
    word and plain words are passed directly to its model. Otherwise, each text is tokenized in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._known = WordCache(self._new_words, _CACHED_BYTES)

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ],
            ID_TYPE,
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array([_PROBE_TEXT, *added_tokens], pa.large_string()).cast(
            pa.large_binary()
        )
        self._by_word = bool(suffix) and self._word_by_word(probe_texts).equals(
            self._whole(probe_texts)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize binary texts and return the concatenated token ids and the offsets of the texts within them."""
        data, offsets = arrays.buffers(
            self._word_by_word(texts) if self._by_word else self._whole(texts)
        )
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def encode_ended(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize like ``encode``, appending ``eos_id`` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        ids_per_text = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_text), ID_TYPE)
        return ids_to_binary(
            ids,
            arrays.lengths_to_offsets(np.fromiter(map(len, ids_per_text), np.int64)),
        )

    def _plain(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.buffers(words)
        byte_level_words = (
            np.insert(BYTE_LETTERS[data], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
            .split()
        )
        results = (
            self._model_alone.encode_batch_fast([batch], is_pretokenized=True)
            for batch in batched(byte_level_words, 256)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in results), ID_TYPE
        )
        return ids_to_binary(
            ids,
            np.r_[0, np.flatnonzero(np.isin(ids, self._word_ends, kind="table")) + 1],
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = _normalize_words(Words.of(texts))
        data, offsets = arrays.buffers(self._known.look_up(words.array()))
        return arrays.binary_array(data, offsets[words.offsets])

    def _new_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), _PLAIN_WORD
        ).to_numpy(False)
        ids = pa.concat_arrays(
            [self._whole(words.filter(~is_plain)), self._plain(words.filter(is_plain))]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence of token ids into a single binary value."""
    return arrays.binary_array(ids.view(np.uint8), offsets * ID_TYPE.itemsize)


def _normalize_words(words: Words) -> Words:
    """Lowercase leading ASCII capitals and split off trailing periods and commas.

    Each change applies only if the adjacent character is a lowercase ASCII letter.
    """
    data = np.pad(words.data, (0, 1))
    starts = words.starts
    ends = words.ends
    data[
        starts[(data[starts] - ord("A") < 26) & (data[starts + 1] - ord("a") < 26)]
    ] |= 0x20
    last_bytes = data[ends - 1]
    to_split = np.flatnonzero(
        ((last_bytes == ord(".")) | (last_bytes == ord(","))) & (ends - starts > 1)
    )
    to_split = to_split[data[ends[to_split] - 2] - ord("a") < 26]
    starts = np.insert(starts, to_split + 1, ends[to_split] - 1)
    ends = np.insert(ends, to_split, ends[to_split] - 1)
    return Words(
        data, words.bounds, starts, ends, np.searchsorted(starts, words.bounds)
    )
