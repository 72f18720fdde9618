"""Detect benchmark questions in documents, even if their numbers, names or units have been changed.

Both sides are normalized into templates (see ``canonical``), whose sliding windows are joined by hash. Consecutive
matching windows form a passage. A passage is a leak if its slot values are consistent with the benchmark's
throughout, or if any of its windows matches verbatim, ignoring case. Values are consistent if slots that are equal
in the benchmark remain equal and distinct names remain distinct. Distinct numbers or units may become equal, since
that can happen when new values are substituted into a question.

The benchmark is deduplicated to one row per window, so each document window joins to at most one row, however
many questions share it. A Bloom filter removes nearly all non-matching windows before the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from plyhouse.llm import arrays
from plyhouse.llm.bloom import bloom_filter, split_by_bloom_filter
from plyhouse.llm.canonical import (
    MAX_BACKREF_DISTANCE,
    LITERAL,
    TemplateReader,
    Templates,
)
from plyhouse.llm.corpus import (
    KEY,
    KEY_COLUMNS,
    document_id,
    pack_with_key,
    map_batches,
    cache_per_worker,
    row_key,
    text_bytes,
    rebatch_by_text_size,
    unpack,
)
from plyhouse.llm.originals import propagate_findings
from plyhouse.operators.skew import HotKeys
from plyhouse.runtime import materialize, materialize_with_metrics

_WINDOW_SCHEMA = """reading int, width int, position bigint, start bigint, end bigint, template bigint, wording bigint,
    literals int, echoes array<bigint>"""


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents against a benchmark.

    ``window`` is the number of terms per window; shorter benchmark items must match in full.

    Matches on fewer than ``min_terms`` terms are weak evidence. A window with fewer literals must match verbatim,
    and an item with fewer terms must also span whole lines. ``reader`` is a ``TemplateReader`` factory, which can
    be overridden to use custom word lists.
    """

    window: int = 13
    min_terms: int = 5
    reader: Callable[[], TemplateReader] = TemplateReader

    def __post_init__(self):
        if not 1 <= self.min_terms <= self.window:
            raise ValueError(
                "The least number of terms is between 1 and the window's length."
            )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the leaked ``item_ids`` and the ``leaks`` for each input row.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. Each leak has ``start`` and ``end`` (a half-open
    character range), ``verbatim`` (whether all slot values are unchanged) and ``item_ids``. If several items share a
    window, the smallest id is reported. Punctuation and whitespace only act as term separators. Verbatim matching is
    case-insensitive; copies with substituted values must keep their capitalization, which is used to identify names.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Items with a null id still count as
    contamination. Each row is evaluated on its own text regardless of its id, and duplicate rows are preserved. Other
    columns are ignored, and empty input produces no rows.
    """
    joined_df = documents_df.select(document_id(), *row_key()).join(
        _find_leaks(documents_df, benchmark_df, config), KEY, "left"
    )
    return joined_df.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "nvl(sort_array(array_distinct(flatten(leaks.item_ids))), array()) AS item_ids",
        "nvl(leaks, array()) AS leaks",
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns.

    ``originals`` holds the documents before any lines were removed (see ``propagate_findings``). If provided, a
    shortened text is also dropped when its original contains a leak, since too little of it may remain to detect.

    Leaks are rare, so only rows that pass a Bloom filter of the contaminated keys are shuffled for the anti-join.
    """
    texts_df = documents_df.select(document_id(), text_bytes())
    texts_df = (
        texts_df
        if originals is None
        else texts_df.union(originals.select(document_id(), text_bytes()))
    )
    leak_keys_df = (
        _find_matching_passages(_matches(texts_df, benchmark_df, config))
        .select(KEY)
        .distinct()
    )
    if originals is not None:
        leak_keys_df = materialize(leak_keys_df)
        leak_keys_df = leak_keys_df.union(
            propagate_findings(leak_keys_df, documents_df, originals)
        )
    leak_keys_df, leak_key_count = materialize_with_metrics(leak_keys_df, count("*"))
    candidates_df, clean_df = split_by_bloom_filter(
        pack_with_key(documents_df), leak_keys_df, KEY, leak_key_count
    )
    return unpack(
        clean_df.unionByName(candidates_df.join(leak_keys_df, KEY, "left_anti"))
    )


def _find_leaks(
    documents_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Collect the leaks for each key, dropping any contained in another leak with the same item ids."""
    span_window = Window.partitionBy(*KEY, "item_ids").orderBy(
        "start", desc("end"), desc("verbatim")
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _find_matching_passages(
            _matches(documents_df, benchmark_df, config).repartition(*KEY)
        )
        .withColumn("covered", max_previous_end)
        .filter("covered IS NULL OR covered < end")
        .groupBy(KEY)
        .agg(
            sort_array(
                collect_list(struct("start", "end", "verbatim", "item_ids"))
            ).alias("leaks")
        )
    )


def _matches(
    documents_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the document windows whose ``template`` or ``wording`` hash matches a benchmark window."""
    window_size = config.window
    min_terms = config.min_terms
    get_reader = cache_per_worker(documents_df.sparkSession, config.reader)

    def parse_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, Templates]]:
        for batch in rebatch_by_text_size(batches):
            for representation_id, templates in enumerate(
                get_reader().read(batch["text"].to_pylist())
            ):
                yield batch.drop_columns("text").append_column(
                    "reading", pa.repeat(representation_id, len(batch))
                ), templates

    def emit_windows(
        keys: pa.RecordBatch, templates: Templates, starts: np.ndarray, width: int
    ) -> Iterator[Sequence]:
        if width < min_terms:
            starts = starts[
                np.isin(starts, templates.line_edges)
                & np.isin(starts + width, templates.line_edges)
            ]
        if len(starts):
            yield _build_windows(keys, templates, starts, width)

    def extract_item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for keys, templates in parse_batches(batches):
            lengths = np.diff(templates.offsets)
            widths = np.repeat(np.minimum(lengths, window_size), lengths)
            for width in np.unique(widths).tolist():
                yield from emit_windows(
                    keys, templates, np.flatnonzero(widths == width), width
                )

    items_df = benchmark_df.select(col("item_id").cast("bigint"), text_bytes())
    item_windows_df, item_window_count, widths = materialize_with_metrics(
        map_batches(
            items_df, extract_item_windows, f"item_id bigint, {_WINDOW_SCHEMA}"
        ),
        count("*"),
        collect_set("width"),
    )
    may_match = bloom_filter(item_windows_df, "template", item_window_count)

    def extract_candidate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Sequence]:
        for keys, templates in parse_batches(batches):
            for width in widths:
                starts = np.flatnonzero(
                    may_match(arrays.window_hashes(templates.template, width))
                )
                yield from emit_windows(keys, templates, starts, width)

    candidates_df = map_batches(
        documents_df.select(*row_key(), text_bytes()),
        extract_candidate_windows,
        f"{KEY_COLUMNS}, {_WINDOW_SCHEMA}",
    )
    candidates_df, candidate_count = materialize_with_metrics(candidates_df, count("*"))
    wording_lookup_df = item_windows_df.groupBy("wording").agg(
        struct(F.min("item_id").alias("item_id")).alias("original")
    )
    template_lookup_df = (
        item_windows_df.filter(col("literals") >= min_terms)
        .groupBy("template", "echoes")
        .agg(F.min("item_id").alias("item_id"))
        .groupBy("template")
        .agg(collect_list(struct("item_id", "echoes")).alias("patterns"))
    )
    matches_df = HotKeys.find(candidates_df, "template", candidate_count).join(
        candidates_df, template_lookup_df, "template", "left"
    )
    matches_df = HotKeys.find(candidates_df, "wording", candidate_count).join(
        matches_df, wording_lookup_df, "wording", "left"
    )
    return matches_df.filter("patterns IS NOT NULL OR original IS NOT NULL")


def _find_matching_passages(matches_df: DataFrame) -> DataFrame:
    """Group consecutive matching windows into passages and keep those with consistent slots or a verbatim window."""
    position_window = Window.partitionBy(*KEY, "reading", "width").orderBy("position")
    passage_start = when(
        coalesce(col("position") - lag("position").over(position_window), lit(2)) > 1,
        col("position"),
    )
    # Mismatches are missing backreferences and, for names, extra ones. References to before the passage are ignored.
    mismatch_bits = (
        "if(own & 1 = 1, own ^ pattern.echoes[place], ~own & pattern.echoes[place])"
    )
    passage_mask = f"shiftleft(2L, int(least(position + place - passage, {MAX_BACKREF_DISTANCE}))) - 2"
    is_consistent = f"array_max(transform(echoes, (own, place) -> {mismatch_bits} & ({passage_mask}))) = 0"
    return (
        matches_df.withColumn("passage", F.max(passage_start).over(position_window))
        .withColumn("fitting", expr(f"filter(patterns, pattern -> {is_consistent})"))
        .groupBy(*KEY, "reading", "width", "passage")
        .agg(
            expr("min(start) AS start"),
            expr("max(end) AS end"),
            expr("every(original IS NOT NULL) AS verbatim"),
            expr(
                "sort_array(collect_set(nvl(original.item_id, array_min(fitting.item_id)))) AS item_ids"
            ),
            expr(
                "any(original IS NOT NULL) OR every(nvl(array_size(fitting), 0) > 0) AS is_leak"
            ),
        )
        .filter("is_leak")
    )


def _build_windows(
    keys: pa.RecordBatch, templates: Templates, starts: np.ndarray, width: int
) -> Sequence:
    """Build the key and ``_WINDOW_SCHEMA`` columns for windows at ``starts``, skipping any that overrun their text."""
    rows = np.searchsorted(templates.offsets, starts, "right") - 1
    rows, starts = (
        column[starts + width <= templates.offsets[rows + 1]]
        for column in (rows, starts)
    )
    term_indices = starts[:, None] + np.arange(width)
    template_hashes, wording_hashes = (
        arrays.window_hashes(terms[term_indices.ravel()], width)[::width].astype(
            np.int64
        )
        for terms in (templates.template, templates.values)
    )
    backrefs = pa.FixedSizeListArray.from_arrays(
        templates.echoes()[term_indices.ravel()], width
    )
    location_columns = (
        starts - templates.offsets[rows],
        templates.starts[starts],
        templates.ends[starts + width - 1],
    )
    literal_counts = (templates.types[term_indices] == LITERAL).sum(axis=1)
    return (
        *keys.take(rows).columns,
        np.full(len(rows), width),
        *location_columns,
        template_hashes,
        wording_hashes,
        literal_counts,
        backrefs,
    )
