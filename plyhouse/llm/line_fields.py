"""Classify the words of each line as fixed or variable within the leaves of the log-template tree.

A field is a (leaf, position, word) combination. Distinct lines are sorted by leaf, so nearly every leaf falls in a
single batch and is processed locally. A leaf at a batch boundary may span any number of batches: each of its blocks
then emits one partial count per field and receives the global totals for the fields it shares with other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, first

from plyhouse.llm import arrays
from plyhouse.llm.corpus import (
    arrow_schema,
    as_table,
    map_batches,
    map_texts,
    rebatch_by_text_size,
)
from plyhouse.llm.words import Words
from plyhouse.operators.skew import HotKeys
from plyhouse.runtime import materialize, materialize_with_metrics

WILDCARD = "<*>"

_BATCH_BYTES = 1 << 20
_TEMPLATE_SCHEMA = "shape_id bigint, text binary"


def infer_templates(
    lines: DataFrame, similarity: float, min_documents: int
) -> DataFrame:
    """Infer ``shape_id, template, template_id`` from rows of ``id, leaf, shape_id, shape``.

    A shape (masked line) is omitted if its template has a fixed word too rare to occur in ``min_documents`` documents.
    """
    threshold = Fraction(similarity).limit_denominator(1 << 20)
    document_counts = lines.groupBy("shape_id").agg(
        count_distinct("id").alias("documents")
    )
    shapes = lines.groupBy("shape_id").agg(
        first("shape").alias("text"), first("leaf").alias("leaf")
    )
    shapes = materialize(shapes.join(document_counts, "shape_id")).repartitionByRange(
        "leaf", "shape_id"
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            leaves = batch["leaf"].to_numpy()
            at_boundary = (leaves == leaves[0]) | (leaves == leaves[-1])
            shape_ids, templates = _Fields(batch.filter(~at_boundary)).templates(
                threshold, min_documents
            )
            yield shape_ids, templates, *[pa.nulls(len(shape_ids))] * 3
            yield *batch.filter(at_boundary).columns, pa.repeat(
                batch["shape_id"][0], at_boundary.sum()
            )

    def process_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        return as_table(
            _Fields(block, totals).templates(threshold, min_documents), schema
        )

    schema = arrow_schema(_TEMPLATE_SCHEMA)
    columns = f"{_TEMPLATE_SCHEMA}, leaf bigint, documents bigint, block bigint"
    rows = materialize(
        map_batches(shapes.sortWithinPartitions("leaf"), process_partition, columns)
    )
    blocks = rows.filter("block IS NOT NULL")
    cogrouped = blocks.groupBy("block").cogroup(
        _cross_block_totals(blocks).groupBy("block")
    )
    templates = (
        rows.filter("block IS NULL")
        .select(schema.names)
        .union(cogrouped.applyInArrow(process_block, _TEMPLATE_SCHEMA))
    )
    return templates.selectExpr(
        "shape_id", "string(text) AS template", "xxhash64(text) AS template_id"
    )


def _cross_block_totals(blocks: DataFrame) -> DataFrame:
    """Return ``block, field, total`` with the global document count of each field that occurs in multiple blocks."""

    def compute_partial_counts(batch: pa.RecordBatch) -> Sequence:
        fields = _Fields(batch)
        lines = pa.table(batch.select(["block", "documents"]))
        words = lines.take(fields.lines).append_column("field", [fields.hashes])
        counts = words.group_by(["block", "field"], use_threads=False).aggregate(
            [("documents", "sum")]
        )
        return counts["block"], counts["field"], counts["documents_sum"]

    counts = map_texts(
        blocks, compute_partial_counts, "block bigint, field bigint, own bigint"
    )
    counts, row_count = materialize_with_metrics(counts, count("*"))
    totals = (
        counts.groupBy("field")
        .agg(F.sum("own").alias("total"), count("*").alias("parts"))
        .filter("parts > 1")
    )
    return (
        HotKeys.find(counts, "field", row_count)
        .join(counts, totals, "field")
        .select("block", "field", "total")
    )


class _Fields:
    """The words in a batch of shapes, each with its line index and field hash. ``totals`` overrides local counts."""

    def __init__(
        self, shapes: pa.RecordBatch | pa.Table, totals: pa.Table | None = None
    ):
        self._shapes, self._totals = shapes, totals
        self._words = words = Words.of(shapes["text"])
        self.lines = arrays.parent_indices(words.offsets)
        position_keys = (
            shapes["leaf"].to_numpy()[self.lines]
            + np.arange(len(self.lines))
            - words.offsets[self.lines]
        )
        hashes = arrays.hash_spans(words.data, words.starts, words.ends) + arrays.mix64(
            position_keys.view(np.uint64)
        )
        self.hashes = arrays.mix64(hashes).view(np.int64)

    def templates(
        self, similarity: Fraction, min_documents: int
    ) -> tuple[pa.Array, pa.Array]:
        """Return the shape ids and templates for shapes whose template could reach ``min_documents``."""
        frequencies = self._frequencies()
        offsets = self._words.offsets
        words = self._words.array().cast(pa.binary())
        # Support is the frequency of the rarest word a line must keep to meet the similarity threshold.
        min_fixed_words = np.maximum(
            -(-np.diff(offsets) * similarity.numerator // similarity.denominator), 1
        )
        support = frequencies[np.lexsort((frequencies, self.lines))][
            offsets[1:] - min_fixed_words
        ]
        is_fixed = (2 * frequencies > support[self.lines]) & pc.not_equal(
            words, WILDCARD.encode()
        ).to_numpy(False)
        may_recur = (
            arrays.counts(is_fixed & (frequencies < min_documents), offsets) == 0
        )
        templates = pa.ListArray.from_arrays(
            offsets, pc.if_else(is_fixed, words, WILDCARD.encode())
        ).filter(may_recur)
        return self._shapes["shape_id"].filter(may_recur), pc.binary_join(
            templates, b" "
        )

    def _frequencies(self) -> np.ndarray:
        encoded = pa.array(self.hashes).dictionary_encode()
        field_indices = encoded.indices.to_numpy()
        counts = np.bincount(
            field_indices, self._shapes["documents"].to_numpy()[self.lines]
        )
        if self._totals:
            totals = self._totals["total"].take(
                pc.index_in(encoded.dictionary, self._totals["field"])
            )
            counts = np.maximum(counts, totals.fill_null(0).to_numpy())
        return counts[field_indices]
