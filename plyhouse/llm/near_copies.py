"""Select one representative text per group of near-duplicates, so corpus statistics count each group once.

Texts are near-duplicates if they share a MinHash LSH band (Broder, 1997). Two texts with 80% of their shingles in
common match with 95% probability, even though their SimHash fingerprints differ in many bits. No candidate pairs are
generated: each band keeps only its first text, which is a plain aggregation regardless of group size. Most bands are
unique and are only counted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode

from plyhouse.llm import arrays
from plyhouse.llm.bloom import bloom_filter, split_by_bloom_filter
from plyhouse.llm.corpus import (
    KEY,
    KEY_COLUMNS,
    document_id,
    map_batches,
    map_texts,
    cache_per_worker,
    row_key,
    text_bytes,
)
from plyhouse.llm.words import TermReader
from plyhouse.runtime import materialize, materialize_with_metrics

DEFAULT_RANK = (1 << 31) - 1

_SHINGLE_TERMS = 3
_BANDS, _HASHES_PER_BAND = 16, 8


@dataclass(frozen=True)
class Representatives:
    """The selected rows: ``texts`` holds their key and binary text, ``ranks`` their materialized ``id, rank``."""

    texts: DataFrame
    ranks: DataFrame


def select_representatives(documents: DataFrame, ranks: DataFrame) -> Representatives:
    """Select the rows that have no earlier near-duplicate, ordering by ``ranks`` (``doc_id, rank``) and then by key.

    Each document gets its lowest rank, or ``DEFAULT_RANK`` if it has none. Texts without terms count as duplicates
    of each other.
    """
    texts = documents.select(*row_key(), text_bytes())
    ranks = ranks.groupBy(document_id().alias("id")).agg(F.min("rank").alias("rank"))
    # Add a unique band per key so the key survives the aggregation even if it is not first in any other band.
    band_members = (
        _shared_bands(texts)
        .join(ranks, "id", "left")
        .selectExpr(
            f"struct(nvl(rank, {DEFAULT_RANK}) AS rank, id, variant, size(bands) AS bands) AS member",
            "explode(array_append(bands, xxhash64(id, variant))) AS band",
        )
    )
    first_per_band = band_members.groupBy("band").agg(
        F.min("member").alias("first"), count("*").alias("size")
    )
    flagged = first_per_band.groupBy("first.rank", "first.id", "first.variant").agg(
        (count("*") > F.max("first.bands")).alias("chosen"),
        (F.min("size") > 1).alias("repeated"),
    )
    is_duplicate = ~col("chosen") | col("repeated")
    flagged, duplicate_count = materialize_with_metrics(flagged, count_if(is_duplicate))
    duplicates = flagged.filter(is_duplicate)
    selected = flagged.filter("chosen")
    candidates, unique_texts = split_by_bloom_filter(
        texts, duplicates, KEY, duplicate_count
    )
    # A second Bloom filter narrows the candidates to the few selected rows, to avoid shuffling duplicate texts.
    keep_keys, keep_count = materialize_with_metrics(
        split_by_bloom_filter(selected, duplicates, KEY, duplicate_count)[0], count("*")
    )
    retained = split_by_bloom_filter(candidates, keep_keys, KEY, keep_count)[0].join(
        keep_keys, KEY, "left_semi"
    )
    return Representatives(
        unique_texts.unionByName(materialize(retained.distinct())),
        selected.select("id", "rank"),
    )


def _shared_bands(texts: DataFrame) -> DataFrame:
    """Return each row's key and the ``bands`` it may share with another row."""
    get_reader = cache_per_worker(texts.sparkSession, TermReader)
    schema = f"{KEY_COLUMNS}, bands array<long>"
    banded = materialize(
        map_texts(
            texts,
            lambda batch: (
                *batch.columns[:-1],
                _hash_bands(get_reader(), batch["text"]),
            ),
            schema,
        )
    )
    repeated = (
        banded.select(explode("bands").alias("band"))
        .groupBy("band")
        .count()
        .filter("count > 1")
    )
    repeated, repeated_count = materialize_with_metrics(repeated, count("*"))
    may_repeat = bloom_filter(repeated, "band", repeated_count)

    def drop_unique_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            bands = batch["bands"].flatten().to_numpy()
            shared_indices = np.flatnonzero(may_repeat(bands.view(np.uint64)))
            offsets = np.searchsorted(
                shared_indices, _BANDS * np.arange(len(batch) + 1)
            )
            yield *batch.columns[:-1], pa.ListArray.from_arrays(
                offsets, bands[shared_indices]
            )

    return map_batches(banded, drop_unique_bands, schema)


def _hash_bands(reader: TermReader, texts: pa.Array) -> pa.Array:
    """Compute the LSH band hashes of each text. Texts shorter than a shingle are padded to one shingle."""
    terms = reader.read(texts.to_pylist())
    padded = np.insert(terms.hashes, np.repeat(terms.offsets[1:], _SHINGLE_TERMS), 0)
    shingle_counts = np.maximum(np.diff(terms.offsets) - _SHINGLE_TERMS + 1, 1)
    shingle_starts = arrays.concat_ranges(
        terms.offsets[:-1] + _SHINGLE_TERMS * np.arange(len(texts)), shingle_counts
    )
    shingles = arrays.window_hashes(padded, _SHINGLE_TERMS)[shingle_starts].astype(
        np.uint32
    )
    starts = arrays.lengths_to_offsets(shingle_counts)[:-1]
    factors = (
        arrays.mix64(
            np.arange(1, _BANDS * _HASHES_PER_BAND + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    bands = arrays.mix64(np.arange(1, _BANDS + 1, dtype=np.uint64))
    for row in factors.reshape(_HASHES_PER_BAND, _BANDS):
        bands = arrays.mix64(
            bands
            + np.column_stack(
                [np.minimum.reduceat(shingles * factor, starts) for factor in row]
            )
        )
    return pa.ListArray.from_arrays(
        _BANDS * np.arange(len(texts) + 1), bands.ravel().view(np.int64)
    )
