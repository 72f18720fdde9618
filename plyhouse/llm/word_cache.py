"""A fixed-size cache of token ids by word, so that each word is tokenized roughly once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plyhouse.llm import arrays


class WordCache:
    """Memoizes ``encode``, which maps each non-empty word to a binary value.

    Words and values are interleaved in one buffer of ``size`` bytes. Each word hashes to two candidate slots, and
    lookups compare the word itself, so a hash collision only costs an extra call to ``encode``.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.Array],
        size: int,
        most_words: int = 1 << 19,
    ):
        self._encode = encode
        self._data = np.zeros(size, np.uint8)
        self._offsets = np.zeros(2 * most_words + 1, np.int64)
        self._slots = np.zeros(4 * most_words, np.int32)
        # Entry 0 is the empty word, the sentinel for an unused slot.
        self._entries = 1

    def look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        words, (data, offsets) = dict_encoded.dictionary, arrays.buffers(
            dict_encoded.dictionary
        )
        hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:])
        candidate_slots = hashes.view(np.uint32).reshape(-1, 2).T % len(self._slots)
        stored = arrays.binary_array(self._data, self._offsets[: 2 * self._entries + 1])
        entry_ids = np.zeros(len(words), np.int32)
        for candidate_ids in self._slots[candidate_slots]:
            entry_ids = np.where(
                pc.equal(stored.take(2 * candidate_ids), words),
                candidate_ids,
                entry_ids,
            )

        misses = np.flatnonzero(entry_ids == 0)
        value_indices = np.arange(len(words))
        value_indices[misses] = len(words) + np.arange(len(misses))
        cached_values = stored.take(2 * entry_ids + 1)
        new_values = self._encode(words.take(misses))
        self._remember(words.take(misses), new_values, candidate_slots[:, misses])
        return pa.concat_arrays([cached_values, new_values]).take(
            value_indices[dict_encoded.indices.to_numpy()]
        )

    def _remember(
        self, words: pa.Array, values: pa.Array, candidate_slots: np.ndarray
    ) -> None:
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        data, offsets = arrays.buffers(
            pa.concat_arrays([words, values]).take(interleaved_indices)
        )
        if self._room_for(offsets) < len(words):
            # Evict the newest entries, since frequent words tend to be cached early.
            self._entries -= self._entries // 4
            self._slots[self._slots >= self._entries] = 0
        count = self._room_for(offsets)
        end_index = 2 * self._entries
        used_bytes = self._offsets[end_index]
        size = offsets[2 * count]
        self._data[used_bytes : used_bytes + size] = data[:size]
        self._offsets[end_index : end_index + 2 * count + 1] = (
            used_bytes + offsets[: 2 * count + 1]
        )
        primary, secondary = candidate_slots[:, :count]
        self._slots[np.where(self._slots[primary] == 0, primary, secondary)] = (
            self._entries + np.arange(count)
        )
        self._entries += count

    def _room_for(self, offsets: np.ndarray) -> int:
        """Return how many of the entries described by ``offsets`` fit in the remaining capacity."""
        free_bytes = len(self._data) - self._offsets[2 * self._entries]
        return min(
            int(np.searchsorted(offsets[2::2], free_bytes, "right")),
            len(self._offsets) // 2 - self._entries,
        )
