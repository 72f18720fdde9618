"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Fingerprints are deduplicated before pairing, so any number of exact duplicates becomes a single leaf
of the trie that ``hamming_join`` traverses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct

from plyhouse.llm import arrays
from plyhouse.llm.bloom import split_by_bloom_filter
from plyhouse.llm.corpus import (
    KEY,
    MAX_ID,
    document_id,
    pack_with_key,
    map_texts,
    row_key,
    text_bytes,
    unpack,
)
from plyhouse.llm.hamming_join import find_hamming_edges
from plyhouse.llm.originals import propagate_findings
from plyhouse.llm.words import Words
from plyhouse.llm.xxh64 import xxh64_spans
from plyhouse.operators.components import connected_components
from plyhouse.operators.skew import HotKeys
from plyhouse.runtime import materialize, materialize_with_metrics

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 14


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per row.

    Shingles are ``shingle_words`` consecutive words (split on ASCII whitespace, with A-Z lowercased) joined by
    spaces; a shorter text is a single shingle. A fingerprint bit is set if it is set in more than half of the
    shingles' XXH64 hashes. Fingerprints within Hamming distance ``max_distance`` share an edge, and
    ``component_id`` is the smallest id in the connected component.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Null ids sort last, so
    ``component_id`` is null only if all ids in the component are. Duplicate rows are preserved. Other columns
    are ignored, and empty input returns no rows.
    """
    return _assign_groups(
        _fingerprint_documents(documents, shingle_words), max_distance
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        f"if(leader.id = {MAX_ID}, doc_id, leader.id) AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``near_duplicate_groups`` group, preserving all columns.

    ``originals`` holds the documents before line removal (see ``propagate_findings``). If given, a shortened text
    gets its original's fingerprint as well as its own, and is kept only if it ranks first in both groups.

    Only rows that pass a Bloom filter on the duplicate keys are shuffled for the join.
    """
    hashed = _fingerprint_documents(documents, shingle_words).withColumn(
        "is_own", lit(True)
    )
    if originals is not None:
        propagated = propagate_findings(
            _fingerprint_documents(originals, shingle_words), documents, originals
        )
        hashed = hashed.unionByName(propagated.withColumn("is_own", lit(False)))
    should_drop = bool_or(struct(*KEY) != col("leader")).alias("loses")
    key_stats = (
        _assign_groups(hashed, max_distance)
        .groupBy(KEY)
        .agg(should_drop, count_if("is_own").alias("rows"))
    )
    duplicates, duplicate_count = materialize_with_metrics(
        key_stats.filter("loses OR rows > 1"), count("*")
    )
    candidates, unique_rows = split_by_bloom_filter(
        pack_with_key(documents), duplicates, KEY, duplicate_count
    )
    return unpack(
        unique_rows.unionByName(
            candidates.join(
                duplicates.filter("loses"), KEY, "left_anti"
            ).dropDuplicates(KEY)
        )
    )


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    return map_texts(
        documents.select(document_id(), *row_key(), text_bytes()),
        lambda batch: (
            *batch.columns[:-1],
            fingerprints(batch["text"], shingle_words).view(np.int64),
        ),
        "doc_id bigint, id bigint, variant bigint, fingerprint bigint",
    )


def _assign_groups(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``leader`` column holding the smallest key in each row's group."""
    if max_distance < 0:
        raise ValueError("A distance is not negative.")
    rows, row_count = materialize_with_metrics(fingerprinted, count("*"))
    nodes = materialize(
        rows.groupBy("fingerprint").agg(F.min(struct(*KEY)).alias("first"))
    )

    symmetric_edges_expr = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    edges = find_hamming_edges(nodes.select("fingerprint"), max_distance).selectExpr(
        symmetric_edges_expr
    )
    components = connected_components(*materialize_with_metrics(edges, count("*")))
    members = materialize(
        nodes.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    with_leader = HotKeys.find(members, "component", row_count).join(
        members.drop("first"), leaders, "component"
    )
    leader_lookup = nodes.join(with_leader, "fingerprint", "left").selectExpr(
        "fingerprint", "nvl(leader, first) AS leader"
    )
    # Spark splits a skewed join partition only if neither side reuses the partitioning of an earlier join.
    return HotKeys.find(rows, "fingerprint", row_count).join(
        rows, materialize(leader_lookup), "fingerprint"
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the unsigned 64-bit SimHash fingerprint of each binary text."""
    data, offsets = arrays.buffers(texts)
    words = Words.of(
        arrays.binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    )
    normalized, word_bounds = words.spaced()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = arrays.concat_ranges(words.offsets[:-1], shingle_counts)
    shingle_rows = np.repeat(np.arange(len(texts)), shingle_counts)

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for i in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        first_words = shingle_starts[i : i + _SHINGLES_PER_BATCH]
        rows = shingle_rows[i : i + _SHINGLES_PER_BATCH]
        starts = word_bounds[first_words]
        ends = (
            word_bounds[
                np.minimum(first_words + shingle_words, words.offsets[rows + 1])
            ]
            - 1
        )
        hashes = xxh64_spans(
            normalized[starts[0] : ends[-1]],
            starts - starts[0],
            ends - starts[0],
            _SEED,
        )
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .astype(np.uint16)
        )
        row_starts = np.flatnonzero(arrays.changes(rows))
        # A batch is too small to overflow a 16-bit counter, so four counters are summed at once as one uint64.
        bit_counts[rows[row_starts]] += np.add.reduceat(
            bits.view(np.uint64), row_starts
        ).view(np.uint16)
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<u8")
        .ravel()
    )
