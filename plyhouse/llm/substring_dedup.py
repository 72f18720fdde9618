"""Word-level substring deduplication with one FM-index per shard.

Passages are sharded by content (see ``passages``), so each one is queried against only the index that could
contain its duplicates, and the cost is linear in the corpus size. A window is a duplicate when its matching
statistic against earlier documents reaches the window length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plyhouse.llm import arrays
from plyhouse.llm.fm_index import NO_WORD, FmIndex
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
from plyhouse.llm.words import Words

_FIELDS = [*LOCATION_COLUMNS, "tag", "shard"]
_STREAMED_PASSAGES = 1 << 15


def remove_repeated_words(
    documents: DataFrame,
    window: int = 13,
    sharding: ShardingConfig = ShardingConfig(passages=150_000),
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace. For each row, returns ``doc_id``, ``n_words``, ``n_removed``,
    ``removed_spans`` (maximal half-open ranges of word indices) and ``kept``, the remaining words joined by spaces.
    Windows are matched exactly against the original input.

    Nothing is removed from null, empty or short texts. Duplicates within a document, or among rows with the same
    id, are kept. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    return remove_duplicate_spans(documents, IndexSearch(window), sharding).selectExpr(
        "doc_id",
        "symbols AS n_words",
        "removed AS n_removed",
        "spans AS removed_spans",
        "rtrim(string(kept)) AS kept",
    )


@dataclass(frozen=True)
class IndexSearch(WindowSearch):
    """FM-index search for duplicate windows. Each symbol is a word with one trailing space."""

    def symbols(self, texts: pa.Array) -> Symbols:
        words = Words.of(texts)
        return Symbols(
            arrays.hash_spans(words.data, words.starts, words.ends),
            words.offsets,
            *words.spaced(),
        )

    def pack(self, passages: pa.Table) -> bytes:
        data, offsets = arrays.buffers(passages["content"])
        return pack_run(
            passages.select(_FIELDS).append_column("length", [np.diff(offsets)]), data
        )

    def merge(self, runs: list[bytes]) -> pa.Table:
        passages, data, _ = unpack_runs(runs, [*_FIELDS, "length"])
        content = arrays.binary_array(
            data, arrays.lengths_to_offsets(passages["length"].to_numpy())
        )
        return passages.append_column("content", content)

    def search(self, runs: list[bytes]) -> pa.Table:
        sources, targets = _sources_and_targets(self.merge(runs))
        marks = [targets.select(LOCATION_COLUMNS)[:0]]
        if len(sources):
            words = Words.of(sources["content"])
            encoded = words.array().dictionary_encode()
            index = FmIndex(
                encoded.indices.to_numpy() + 1, words.offsets, sources["id"].to_numpy()
            )
            for start in range(0, len(targets), _STREAMED_PASSAGES):
                marks.append(
                    self._stream(
                        targets[start : start + _STREAMED_PASSAGES],
                        index,
                        encoded.dictionary,
                    )
                )
        return pa.concat_tables(marks)

    def _stream(
        self, passages: pa.Table, index: FmIndex, vocabulary: pa.Array
    ) -> pa.Table:
        """Query the index and mark the passage ranges whose matching statistics reach the window length."""
        words = Words.of(passages["content"])
        word_ids = (
            pc.add(pc.index_in(words.array(), vocabulary), 1)
            .fill_null(NO_WORD)
            .to_numpy()
        )
        match_lengths = index.matching_statistics(
            word_ids, words.offsets, passages["id"].to_numpy()
        )
        matches = np.flatnonzero(match_lengths >= self.width)
        rows = arrays.parent_indices(words.offsets)[matches]
        span_starts = np.flatnonzero(
            arrays.changes(rows) | arrays.changes(matches - np.arange(len(matches)))
        )
        span_offsets = matches[span_starts] - words.offsets[rows[span_starts]]
        return build_marks(
            passages,
            rows[span_starts],
            span_offsets,
            np.diff(span_starts, append=len(matches)),
        )


def _sources_and_targets(passages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the distinct passages a later document could duplicate, and all passages that could duplicate an earlier one."""
    ids = passages["id"].to_numpy()
    tags = passages["tag"].to_numpy()
    sources = passages.filter(ids < arrays.transform_by_group(np.maximum, ids, tags))
    distinct = sources.group_by("content", use_threads=False).aggregate([("id", "min")])
    return distinct.rename_columns({"id_min": "id"}), passages.filter(
        ids > arrays.transform_by_group(np.minimum, ids, tags)
    )
