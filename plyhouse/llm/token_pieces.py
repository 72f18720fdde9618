"""Tokenise documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plyhouse.llm import arrays
from plyhouse.llm.corpus import document_id, map_texts, cache_per_worker, text_bytes
from plyhouse.llm.encoder import Encoder, ids_to_binary


def token_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit) per piece.

    Each document is encoded with the tokenizer in ``tokenizer_file``, without special tokens, followed by ``end_id``.
    Documents over ``max_length`` tokens are split into full-length pieces and a remainder. No shuffle is required.

    Null or empty text encodes to just ``end_id``, and invalid UTF-8 bytes are decoded as replacement characters.
    Rows with null or duplicate ids are included. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = cache_per_worker(documents.sparkSession, lambda: Encoder(tokenizer_json))

    def encode_and_split(batch: pa.RecordBatch) -> Sequence:
        ids, offsets = encoder().encode_ended(batch["text"], end_id)
        counts = -(-np.diff(offsets) // max_length)
        rows = np.repeat(np.arange(len(batch)), counts)
        piece_indices = arrays.concat_ranges(np.zeros_like(counts), counts)
        boundaries = np.r_[offsets[rows] + piece_indices * max_length, len(ids)]
        return (
            batch["doc_id"].take(rows),
            piece_indices,
            piece_indices * max_length,
            np.diff(boundaries),
            ids_to_binary(ids, boundaries),
        )

    texts_df = documents.select(document_id(), text_bytes())
    return map_texts(
        texts_df,
        encode_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
