"""Token alignment between two vocabularies, computed over a corpus that contains duplicate texts.

Documents are shuffled by their full text, so each distinct text is tokenised and aligned once, producing a compact
list of token id pairs. The pairs are counted, weighted by how often each text occurs. Each list is then scored
against those counts, and the metrics are joined back to the documents on a digest of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    inline,
    length,
    sha2,
    unhex,
)
from sentencepiece import SentencePieceProcessor

from plyhouse.llm import arrays
from plyhouse.llm.aligner import Aligner
from plyhouse.llm.corpus import (
    document_id,
    map_batches,
    map_texts,
    cache_per_worker,
    text_bytes,
)
from plyhouse.llm.planes import join_planes, split_planes
from plyhouse.operators.skew import HotKeys
from plyhouse.runtime import materialize, temporary_table

_SIZES = ["n_a", "n_b", "n_groups", "n_links"]
_TEXT_SCHEMA = (
    f"digest binary, copies bigint, {', '.join(f'{name} bigint' for name in _SIZES)}"
)
_LINKS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class CorpusAlignment:
    """Per-document metrics in ``documents``, and the linked token ``pairs`` as ``a_id, b_id, count, is_best``."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    documents: DataFrame,
    tokenizer_file: str,
    model_file: str,
    keep: Callable[[Column], Column] = lambda groups: groups,
    broadcast_pairs: int = 3_000_000,
) -> CorpusAlignment:
    """Align the byte-level tokenizer in ``tokenizer_file`` (A) with the SentencePiece model in ``model_file`` (B).

    Both encode the text with a leading space and treat special tokens as plain text. Shared token boundaries split
    the text into groups, and every A token in a group is linked to every B token in it. An id pair's ``count`` is
    the number of rows that link it, and ``is_best`` is true if no pair with the same A id has a higher count.

    Each row gets ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair ``is_best``),
    ``count_sum`` (summed over its links) and ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``. ``groups`` is four times
    the size of the text, so ``keep`` can shrink it before it is stored. At most ``broadcast_pairs`` of the most
    frequent pairs are broadcast and the rest are joined; this setting does not affect the results.

    A text has no tokens if it is null, empty or does not round-trip through either tokenizer. Texts are never
    truncated. Every row is counted and returned regardless of its id, including duplicates. Other columns are
    ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    model_proto = Path(model_file).read_bytes()
    aligner = cache_per_worker(
        documents.sparkSession, partial(Aligner, tokenizer_json, model_proto)
    )
    texts = documents.select(document_id(), text_bytes())
    digest = unhex(sha2("text", 256)).alias("digest")
    distinct_texts = (
        texts.groupBy("text")
        .agg(count("*").alias("copies"))
        .select(digest, "copies", "text")
    )
    aligned = map_texts(
        distinct_texts,
        partial(_align, aligner),
        f"{_TEXT_SCHEMA}, groups string, pairs binary",
    )

    with temporary_table(aligned.withColumn("groups", keep(col("groups")))) as aligned:
        pairs = _count_pairs(
            aligned, len(SentencePieceProcessor(model_proto=model_proto))
        )
        metrics = _compute_alignment_metrics(aligned, pairs, broadcast_pairs)
    joined = HotKeys.among(metrics, "digest", "copies").join(
        texts.select("doc_id", digest), metrics, "digest"
    )
    return CorpusAlignment(
        joined.select("doc_id", *_SIZES, "n_best", "count_sum", "groups"),
        pairs.drop("pair"),
    )


def _align(aligner: Callable[[], Aligner], batch: pa.RecordBatch) -> Sequence:
    sizes, groups, *pairs = aligner().align(batch["text"])
    return batch["digest"], batch["copies"], *sizes, groups, _pack_pairs(*pairs)


def _count_pairs(aligned: DataFrame, b_vocab_size: int) -> DataFrame:
    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows, pairs, _, offsets in _unpack_pairs(batches):
            weighted = pa.table(
                {
                    "pair": pairs,
                    "copies": np.repeat(rows["copies"].to_numpy(), np.diff(offsets)),
                }
            )
            sums = weighted.group_by("pair", use_threads=False).aggregate(
                [("copies", "sum")]
            )
            yield sums["pair"], sums["copies_sum"]

    counts = map_batches(
        aligned.select("copies", "n_links", "pairs"),
        compute_partial_counts,
        "pair bigint, count bigint",
    )
    counts = counts.groupBy("pair").agg(F.sum("count").alias("count"))
    id_exprs = (
        f"int(pair div {b_vocab_size}) AS a_id",
        f"int(pair % {b_vocab_size}) AS b_id",
    )
    with temporary_table(counts.selectExpr("pair", *id_exprs, "count")) as counts:
        # Small enough to broadcast: at most one row per A token id.
        max_counts = broadcast(
            counts.groupBy("a_id").agg(F.max("count").alias("highest"))
        )
        joined = counts.join(max_counts, "a_id")
        return materialize(
            joined.selectExpr(
                "pair", "a_id", "b_id", "count", "count = highest AS is_best"
            )
        )


def _compute_alignment_metrics(
    aligned: DataFrame, pairs: DataFrame, broadcast_pairs: int
) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` for each distinct text.

    Frequent pairs would skew a join, so they use a broadcast lookup. Only the rarer pairs go through a shuffle join.
    """
    frequent = pairs.filter(
        col("count") >= _broadcast_count_threshold(pairs, broadcast_pairs)
    )
    frequent = (
        frequent.selectExpr("pair", "2 * count + int(is_best) AS value")
        .toArrow()
        .sort_by("pair")
    )
    # Append a sentinel larger than any pair so that searchsorted always returns a valid index.
    lookup = (
        np.r_[frequent["pair"].to_numpy(), np.iinfo(np.int64).max],
        np.r_[frequent["value"].to_numpy(), 0],
    )
    get_lookup = cache_per_worker(aligned.sparkSession, lambda: lookup)

    def look_up_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        keys, values = get_lookup()
        for rows, batch_pairs, link_counts, offsets in _unpack_pairs(batches):
            encoded = pa.array(batch_pairs).dictionary_encode()
            positions = np.searchsorted(
                keys, distinct_pairs := encoded.dictionary.to_numpy()
            )
            pair_values = (values[positions] * (keys[positions] == distinct_pairs))[
                encoded.indices.to_numpy()
            ]
            missing = np.flatnonzero(pair_values == 0)
            rare_pairs = pa.StructArray.from_arrays(
                [batch_pairs[missing], link_counts[missing]], ["pair", "links"]
            )
            sums = (
                arrays.sums(link_counts * field, offsets)
                for field in (pair_values & 1, pair_values >> 1)
            )
            yield *rows.columns, *sums, pa.ListArray.from_arrays(
                np.searchsorted(missing, offsets), rare_pairs
            )

    schema = f"{_TEXT_SCHEMA}, groups string, n_best bigint, count_sum bigint, rare array<struct<pair: bigint, links: bigint>>"
    with temporary_table(map_batches(aligned, look_up_pairs, schema)) as texts:
        rare = (
            texts.select("digest", inline("rare")).join(pairs, "pair").groupBy("digest")
        )
        rare = rare.agg(
            expr("sum(links * int(is_best)) AS more_best"),
            expr("sum(links * count) AS more_counts"),
        )
        total_exprs = (
            "n_best + nvl(more_best, 0) AS n_best",
            "count_sum + nvl(more_counts, 0) AS count_sum",
        )
        metrics = texts.join(rare, "digest", "left").selectExpr(
            "digest", "copies", *_SIZES, "groups", *total_exprs
        )
        return materialize(metrics)


def _broadcast_count_threshold(pairs: DataFrame, limit: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most ``limit`` pairs."""
    for bits, n_pairs in sorted(
        pairs.groupBy(length(F.bin("count")).alias("bits")).count().collect(),
        reverse=True,
    ):
        if (limit := limit - n_pairs) < 0:
            return 1 << bits
    return 1


def _pack_pairs(
    pairs: np.ndarray, link_counts: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    """Serialise each text's delta-encoded pairs and link counts as compressed byte planes, under three bytes per pair."""
    deltas = np.diff(pairs, prepend=0)
    text_starts = offsets[offsets < len(pairs)]
    deltas[text_starts] = pairs[text_starts]
    planes = np.vstack([split_planes(deltas), split_planes(link_counts)])
    compress = zstandard.ZstdCompressor(1).compress
    return [
        compress(planes[:, start:end].tobytes())
        for start, end in pairwise(offsets.tolist())
    ]


def _unpack_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batch slices without the ``pairs`` column, along with their decoded ``_pack_pairs`` inputs."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row_slice in arrays.batch_slices(
            batch["n_links"].to_numpy(), _LINKS_PER_BATCH
        ):
            rows = batch[row_slice]
            blocks = [
                np.frombuffer(decompress(blob), np.uint8).reshape(16, -1)
                for blob in rows["pairs"].to_pylist()
            ]
            offsets = arrays.lengths_to_offsets([block.shape[1] for block in blocks])
            deltas, link_counts = (
                join_planes(planes, offsets[-1], np.int64)
                for planes in np.vsplit(np.hstack(blocks), 2)
            )
            prefix_sums = arrays.lengths_to_offsets(deltas)
            pairs = prefix_sums[1:] - np.repeat(
                prefix_sums[offsets[:-1]], np.diff(offsets)
            )
            yield rows.drop_columns("pairs"), pairs, link_counts, offsets
