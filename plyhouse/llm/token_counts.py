"""Compute exact token counts without tokenising, by running a transducer over all text chunks in parallel.

A chunk's entry state is not known in advance, so the chunk is run from every state consistent with the preceding
characters. This yields a map from entry state to exit state and emitted token count. Map composition is
associative, so a parallel prefix scan gives the cumulative token count at the end of every chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from plyhouse.errors import ModelError
from plyhouse.llm import arrays
from plyhouse.llm.corpus import (
    document_id,
    map_batches,
    cache_per_worker,
    text_bytes,
    rebatch_by_text_size,
)
from plyhouse.llm.transducer import END, SPACE, START, CountingTransducer

_CHUNK_LENGTH = 128
_BATCH_BYTES = 2 << 20


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row, without a shuffle.

    ``model_file`` must be a SentencePiece BPE model with byte fallback and no normalisation; other models raise
    ``ModelError``. Counts match SentencePiece's, excluding BOS and EOS tokens. Null or empty text has zero tokens,
    and invalid UTF-8 bytes count as replacement characters. Null and duplicate ids are passed through.
    Other columns are ignored, and empty input returns no rows.
    """
    scores = read_scores(model_file)
    get_transducer = cache_per_worker(
        documents.sparkSession, lambda: CountingTransducer(scores)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            texts = [
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            ]
            yield batch["doc_id"], pc.binary_length(batch["text"]), token_counts(
                get_transducer(), texts
            )

    texts_df = documents.select(document_id(), text_bytes())
    counts_df = map_batches(
        texts_df, count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def read_scores(model_file: str) -> dict[str, float]:
    """Return the scores of a model's non-special pieces, after validating the model against a probe string."""
    model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
    special = (model.is_byte, model.is_control, model.is_unknown)
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in range(len(model))
        if not any(f(i) for f in special)
    }
    probe = " Ａ  ﬁ\t\U0010ffff " + "".join(list(scores)[::200]).replace(SPACE, " ")
    if (
        model.normalize(probe) != f" {probe}".replace(" ", SPACE)
        or not scores.keys() >= set("".join(scores))
        or token_counts(CountingTransducer(scores, table_bits=16), [probe])[0]
        != len(model.encode(probe))
    ):
        raise ModelError(
            f"{model_file} is not a BPE model with byte fallback and without normalisation."
        )
    return scores


def token_counts(
    transducer: CountingTransducer,
    texts: Sequence[str],
    chunk_length: int = _CHUNK_LENGTH,
) -> np.ndarray:
    """Return the token count of each text. ``texts`` must not be empty."""
    transducer.limit_memory()
    # SentencePiece prepends a space. Each text is terminated with END, which also pads its last chunk.
    texts = [text and f" {text}" for text in texts]
    lengths = np.array([len(text) for text in texts])
    chunk_offsets = arrays.lengths_to_offsets(lengths // chunk_length + 1)
    starts = chunk_offsets[:-1] * chunk_length
    size = chunk_offsets[-1] * chunk_length
    symbols = np.full(size, END, transducer.symbols.dtype)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    symbols[arrays.span_mask(size, starts, starts + lengths)] = transducer.symbols[
        code_points
    ]

    lookback = 16
    while (
        state_maps := _state_maps(
            transducer, symbols.reshape(-1, chunk_length), lookback
        )
    ) is None:
        lookback *= 2
    return np.diff(compose_prefixes(*state_maps)[chunk_offsets[1:] - 1, 0], prepend=0)


def compose_prefixes(exits: np.ndarray, emitted: np.ndarray) -> np.ndarray:
    """Return cumulative token counts per chunk, for each entry state of the first chunk (Hillis-Steele scan).

    From entry ``e``, chunk ``c`` emits ``emitted[c, e]`` tokens and moves to entry ``exits[c, e]`` of the next chunk.
    """
    exits = exits.copy()
    emitted = emitted.copy()
    step = 1
    while step < len(exits):
        emitted[step:] = emitted[:-step] + np.take_along_axis(
            emitted[step:], exits[:-step], axis=1
        )
        exits[step:] = np.take_along_axis(exits[step:], exits[:-step], axis=1)
        step *= 2
    return emitted


def _state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, lookback: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the inputs to ``compose_prefixes``, or None if a state depends on more than ``lookback`` characters."""
    lanes = _entry_lanes(transducer, chunks, lookback)
    chunk_ids = lanes >> 32
    states = lanes & 0xFFFFFFFF
    counts = np.zeros(len(lanes), np.int64)
    for start in range(0, len(lanes), transducer.most_lanes):
        block = slice(start, start + transducer.most_lanes)
        for column in np.ascontiguousarray(chunks[chunk_ids[block]].T):
            states[block], emitted = transducer.advance(states[block], column)
            counts[block] += emitted

    next_lanes = (chunk_ids + 1) % len(chunks) << 32 | states
    successors = np.searchsorted(lanes, next_lanes) % len(lanes)
    if (lanes[successors] != next_lanes).any():
        return None
    entries = np.arange(len(lanes)) - np.searchsorted(chunk_ids, chunk_ids)
    exits, emitted = np.zeros((2, len(chunks), entries.max() + 1), np.int64)
    exits[chunk_ids, entries], emitted[chunk_ids, entries] = entries[successors], counts
    return exits, emitted


def _entry_lanes(
    transducer: CountingTransducer, chunks: np.ndarray, lookback: int
) -> np.ndarray:
    """Return the candidate entry states of each chunk, packed as ``chunk << 32 | state`` and sorted.

    A state is a suffix of the preceding text, reached by reading that suffix from the start state. A non-mergeable
    character pair within ``lookback`` determines the state uniquely; otherwise every suffix is a candidate.
    """

    def get_preceding_symbols(chunk_ids: np.ndarray, distance: int) -> np.ndarray:
        return chunks.ravel()[np.maximum(chunk_ids * chunks.shape[1] - distance, -1)]

    unresolved, lanes = np.arange(len(chunks)), []
    resolved_by_distance = []
    for distance in range(1, lookback + 1):
        resolved = transducer.separates(
            get_preceding_symbols(unresolved, distance + 1),
            get_preceding_symbols(unresolved, distance),
        )
        resolved_by_distance.append(unresolved[resolved])
        unresolved = unresolved[~resolved]
    for distance, resolved in enumerate([unresolved[:0], *resolved_by_distance]):
        candidates = np.r_[resolved, unresolved]
        for start in range(0, len(candidates), transducer.most_lanes):
            chunk_ids = candidates[start : start + transducer.most_lanes]
            states = np.full(len(chunk_ids), START)
            for offset in range(distance, 0, -1):
                states = transducer.advance(
                    states, get_preceding_symbols(chunk_ids, offset)
                )[0]
            lanes.append(chunk_ids << 32 | states)
    return np.unique(np.concatenate(lanes))
