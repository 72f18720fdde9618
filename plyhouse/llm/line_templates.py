"""Remove boilerplate lines, including those that vary between pages, using a log-template tree.

The tree follows Drain (He, Zhu, Zheng and Lyu, ICWS 2017). Words containing a digit are masked with the wildcard,
and each line is routed to a leaf at a fixed depth, first by word count and then by its leading words.

Drain updates a leaf's templates one line at a time, which is order-dependent and requires the whole leaf in one
task. Here each leaf counts word frequencies by position (see ``line_fields``). A line keeps its most frequent words,
at least a ``similarity`` fraction of them, and much rarer words become variable fields. Lines with the same template
therefore match in at least that fraction of positions, and a leaf of any size can be split across tasks.

Templates with variable fields and very short lines need many documents to rule out chance matches. A longer exact
duplicate needs only two: unless it matches a recurring template, it becomes its own template, with digits unmasked.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    split,
    when,
    xxhash64,
)

from plyhouse.llm import arrays
from plyhouse.llm.bloom import bloom_filter
from plyhouse.llm.corpus import (
    KEY,
    KEY_COLUMNS,
    join_results,
    map_texts,
    row_key,
    text_bytes,
    unpack,
)
from plyhouse.llm.line_fields import WILDCARD, infer_templates
from plyhouse.llm.words import Words
from plyhouse.operators.skew import HotKeys
from plyhouse.runtime import materialize, materialize_with_metrics, materialize_result

_HAS_DIGIT, _HAS_LETTER = 1, 2

# A line is very short if it exceeds neither limit. The byte limit handles scripts without spaces between words.
_SHORT_WORDS, _SHORT_BYTES = 3, 50


@dataclass(frozen=True)
class LineTemplates:
    """Recurring ``templates`` (``template_id, template, n_documents, first_id``) and their matching ``lines``."""

    templates: DataFrame
    lines: DataFrame


def find_line_templates(
    documents: DataFrame,
    min_documents: int = 10,
    leading_words: int = 2,
    similarity: float = 0.7,
) -> LineTemplates:
    """Find line templates that occur in at least ``min_documents`` distinct document ids, plus exact duplicates.

    An exact duplicate is a line of over three words or 50 bytes that occurs word for word in two or more document ids.

    Lines are split on line feeds and words on ASCII whitespace. Blank lines have no template. A line is left
    unmasked if masking would leave no word containing a letter, as in a row of numbers.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity is a share above 0 and at most 1.")
    candidates, line_count = _candidate_lines(documents, min_documents, leading_words)
    lines = candidates.filter("shape IS NOT NULL")
    by_shape = materialize_result(
        documents.sparkSession,
        lambda: infer_templates(lines, similarity, min_documents),
    )
    hot_shapes = HotKeys.find(candidates, "shape_id", line_count)
    locations = lines.select(*KEY, "line", "shape_id")
    recurring = _find_recurring_templates(
        hot_shapes.join(locations, by_shape.drop("template"), "shape_id"), min_documents
    )
    recurring_shapes = HotKeys.find(by_shape, "template_id", line_count).join(
        by_shape, recurring, "template_id"
    )
    matched = hot_shapes.join(
        locations, recurring_shapes.drop("template", "n_documents"), "shape_id"
    )

    exact_candidates = candidates.filter("wording IS NOT NULL")
    matched_shapes = recurring_shapes.select("shape_id", "first_id")
    unmatched = materialize(
        hot_shapes.join(
            exact_candidates.select(*locations.columns, "wording_id"),
            matched_shapes,
            "shape_id",
            "left",
        )
        .filter("first_id IS NULL")
        .selectExpr(*KEY, "line", "wording_id AS template_id")
    )
    duplicates = _find_recurring_templates(unmatched, 2)
    exact_templates = exact_candidates.selectExpr(
        "wording_id AS template_id", "string(wording) AS template"
    ).distinct()
    duplicate_lines = HotKeys.find(unmatched, "template_id", line_count).join(
        unmatched, duplicates, "template_id"
    )
    return LineTemplates(
        recurring_shapes.drop("shape_id")
        .distinct()
        .unionByName(exact_templates.join(duplicates, "template_id")),
        matched.drop("shape_id").unionByName(duplicate_lines.drop("n_documents")),
    )


def drop_template_lines(
    documents: DataFrame, line_templates: LineTemplates, keep_first: bool = True
) -> DataFrame:
    """Remove the lines listed in ``line_templates``, adding ``n_lines`` (the original count) and ``n_dropped``.

    With ``keep_first``, each template's lines are kept in the document with the smallest id, so one copy of a
    duplicated text is retained. The rest of the text is unchanged, and a text may become empty.

    Null and empty texts are preserved and have zero lines. Null ids sort last. Duplicate rows are preserved
    and count as one document. Other columns pass through unless their name collides with an output column.
    """
    lines = (
        line_templates.lines.filter("id <> first_id")
        if keep_first
        else line_templates.lines
    )
    joined = join_results(
        documents, lines.groupBy(KEY).agg(collect_set("line").alias("dropped"))
    )
    cleaned_sql = "array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), line -> lines[line]), '\\n')"
    return unpack(
        joined.withColumn("lines", split(col("document.text").cast("string"), "\n")),
        text=expr(f"if(dropped IS NULL, string(document.text), {cleaned_sql})"),
        n_lines=expr("bigint(if(document.text <> '', size(lines), 0))"),
        n_dropped=expr("bigint(nvl(array_size(dropped), 0))"),
    )


def _find_recurring_templates(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return ``template_id, n_documents, first_id`` for templates found in at least ``min_documents`` documents."""
    return materialize(
        lines.groupBy("template_id")
        .agg(count_distinct("id").alias("n_documents"), F.min("id").alias("first_id"))
        .filter(col("n_documents") >= min_documents)
    )


def _candidate_lines(
    documents: DataFrame, min_documents: int, leading_words: int
) -> tuple[DataFrame, int]:
    """Return the lines that may recur, selected with a Bloom filter, and their count.

    ``shape`` (the masked words) is set if the line's leaf may have enough lines for a recurring template.
    ``wording`` (the unmasked words) is set if the line may be an exact duplicate.
    """
    texts = documents.select(*row_key(), text_bytes())
    hashes = map_texts(
        texts.select("text"),
        lambda batch: _ParsedLines(batch, leading_words).hashes(),
        "hash bigint, is_leaf boolean",
    )
    is_frequent = col("count") >= when(col("is_leaf"), min_documents).otherwise(2)
    frequent, hash_count = materialize_with_metrics(
        hashes.groupBy("hash", "is_leaf").count().filter(is_frequent), count("*")
    )
    may_be_frequent = bloom_filter(frequent, "hash", hash_count)
    lines = map_texts(
        texts,
        lambda batch: _ParsedLines(batch, leading_words).candidates(may_be_frequent),
        f"{KEY_COLUMNS}, line int, leaf bigint, shape binary, wording binary",
    )
    id_columns = {
        "shape_id": xxhash64("leaf", "shape"),
        "wording_id": xxhash64("wording"),
    }
    return materialize_with_metrics(lines.withColumns(id_columns), count("*"))


class _ParsedLines:
    """The tokenized lines of a batch, with a wildcard mask and hashes of each line's words and tree path."""

    def __init__(self, batch: pa.RecordBatch, leading_words: int):
        self._batch = batch
        self._words = Words.of(batch["text"])
        self._lines = self._words.lines()
        data = self._words.data
        line_starts = self._lines.offsets[:-1]
        self._lengths = np.diff(self._lines.offsets)

        digits = data - ord("0") < 10
        letters = ((data | 0x20) - ord("a") < 26) | (data >= 0x80)
        flags = np.bitwise_or.reduceat(
            digits.view(np.uint8) + letters.view(np.uint8) * _HAS_LETTER,
            self._words.starts,
        )
        has_alpha_word = np.logical_or.reduceat(flags == _HAS_LETTER, line_starts)
        self._masked = (flags & _HAS_DIGIT > 0) & np.repeat(
            has_alpha_word, self._lengths
        )

        self.leaves = arrays.mix64(self._lengths.astype(np.uint64))
        for depth in range(leading_words):
            line_idx = np.flatnonzero(self._lengths > depth)
            word_idx = line_starts[line_idx] + depth
            hashes = arrays.hash_spans(
                data, self._words.starts[word_idx], self._words.ends[word_idx]
            )
            self.leaves[line_idx] = arrays.mix64(
                self.leaves[line_idx] + hashes * ~self._masked[word_idx]
            )

        normalized, byte_offsets = self._words.spaced()
        starts = byte_offsets[line_starts]
        ends = byte_offsets[self._lines.offsets[1:]] - 1
        self._wordings = arrays.hash_spans(normalized, starts, ends)
        self._long = (self._lengths > _SHORT_WORDS) | (ends - starts > _SHORT_BYTES)

    def hashes(self) -> Sequence:
        """Return leaf hashes for all lines and wording hashes for all but very short ones, with an ``is_leaf`` flag."""
        hashes = np.concatenate([self.leaves, self._wordings[self._long]])
        return hashes.view(np.int64), np.arange(len(hashes)) < len(self.leaves)

    def candidates(self, hash_filter: Callable[[np.ndarray], np.ndarray]) -> Sequence:
        """Return key, line number, leaf, shape and wording for lines whose leaf or wording passes ``hash_filter``."""
        has_shape = hash_filter(self.leaves)
        has_wording = hash_filter(self._wordings) & self._long
        line_idx = np.flatnonzero(has_shape | has_wording)
        lengths = self._lengths[line_idx]
        word_idx = arrays.concat_ranges(self._lines.offsets[line_idx], lengths)
        unmasked = self._words.array().take(word_idx).cast(pa.binary())
        masked = pc.if_else(self._masked[word_idx], WILDCARD.encode(), unmasked)

        def join_words(words: pa.Array, is_selected: np.ndarray) -> pa.Array:
            line_texts = pc.binary_join(
                pa.ListArray.from_arrays(arrays.lengths_to_offsets(lengths), words),
                b" ",
            )
            return pc.if_else(is_selected[line_idx], line_texts, None)

        keys = self._batch.select(KEY).take(self._lines.texts[line_idx])
        location_columns = (
            *keys.columns,
            self._lines.numbers[line_idx],
            self.leaves[line_idx].view(np.int64),
        )
        return (
            *location_columns,
            join_words(masked, has_shape),
            join_words(unmasked, has_wording),
        )
