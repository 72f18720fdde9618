"""Read compressed PGN dumps into a DataFrame with one game per row, decompressing them once.

Spark's text source reads each ``.zst`` file in a single task, and a corrupt file either fails the job or yields
the games before the corruption. This reader splits dumps across tasks at frame boundaries. The caller's output
is staged while tasks report the status of each span, and only rows from valid dumps are returned.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.accumulators import Accumulator, AddingAccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plyhouse.functions.headers import WHITE_SPACE, strip_moves
from plyhouse.runtime import literal_table, materialize, parallelism
from plyhouse.sources.archive import SCHEMAS
from plyhouse.sources.filesystem import arrow_location
from plyhouse.sources.frames import GAME_START, SEPARATOR, SpanReader, find_first_frame

log = logging.getLogger(__name__)

# Compressed bytes per task; decompressed PGN is about six times as large.
SPLIT_BYTES = 32 << 20

# Exceeds the maximum records per compressed byte, so IDs derived from a span's offset stay unique.
_IDS_PER_BYTE = 1 << 13


class DumpFile(NamedTuple):
    """An input dump: its dataset name, fully qualified path and size in bytes."""

    dataset: str
    path: str
    size: int


class _Span(NamedTuple):
    dataset: str
    path: str
    start: int
    end: int


class _SpanReport(NamedTuple):
    reached: int | None
    records: int
    error: str | None


@dataclass(frozen=True)
class ScanResult:
    """Staged ``rows`` and record counts (``records``) for valid dumps, and error messages for ``unreadable`` ones."""

    rows: DataFrame
    records: dict[str, int]
    unreadable: dict[str, str]


def scan_dumps(
    spark: SparkSession,
    dumps: Iterable[DumpFile],
    stage: Callable[[DataFrame], DataFrame] = materialize,
    moves: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> ScanResult:
    """Read all records, including malformed and duplicate ones, and log any corrupt dumps.

    ``stage`` receives ``record_id, dataset, pgn`` and must materialize and return its output, keeping the
    ``dataset`` column. Within a dump, IDs are unique and increase in file order. If ``moves`` is false, a record
    may contain only its header and final token. Tasks send only one row per split back to the driver.
    """
    frame_starts = _find_frame_starts(spark, list(dumps), split_bytes)
    while True:
        spans_by_dump = {
            dump: _build_spans(dump, offsets) for dump, offsets in frame_starts.items()
        }
        report_acc = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
        staged_df = stage(
            _read_records(
                spark,
                [span for spans in spans_by_dump.values() for span in spans],
                report_acc,
                moves,
                split_bytes,
            )
        )
        reports = {
            _Span(*span): _SpanReport(*report) for span, report in report_acc.value
        }
        corrected_starts = {
            dump: _correct_frame_starts(dump, spans, reports)
            for dump, spans in spans_by_dump.items()
        }
        if corrected_starts == frame_starts:
            break
        frame_starts = corrected_starts

    record_counts, read_errors = {}, {}
    for dump, spans in spans_by_dump.items():
        if error := next(
            (reports[span].error for span in spans if reports[span].error), None
        ):
            log.warning("%s is unreadable: %s", dump.path, error)
            read_errors[dump.dataset] = error
        else:
            record_counts[dump.dataset] = sum(reports[span].records for span in spans)
    return ScanResult(
        staged_df.filter(~col("dataset").isin(*read_errors)), record_counts, read_errors
    )


def measure_dumps(
    spark: SparkSession, dumps: Iterable[DumpFile], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return each dump's decompressed size and number of game start lines. A corrupt dump fails the job."""
    frame_starts = _find_frame_starts(spark, list(dumps), split_bytes)
    spans = [
        span
        for dump, offsets in frame_starts.items()
        for span in _build_spans(dump, offsets)
    ]
    block_stats_df = _map_spans(
        spark,
        spans,
        split_bytes,
        _measure_span,
        "dataset string, text_bytes bigint, event_lines bigint",
    )
    return block_stats_df.groupBy("dataset").sum().toDF(*block_stats_df.columns)


def _build_spans(dump: DumpFile, starts: Iterable[int]) -> list[_Span]:
    return [
        _Span(dump.dataset, dump.path, start, end)
        for start, end in pairwise([*starts, dump.size])
    ]


def _find_frame_starts(
    spark: SparkSession, dumps: Sequence[DumpFile], split_bytes: int
) -> dict[DumpFile, list[int]]:
    """Find the first candidate frame offset in each split. Single-split dumps do not need a Spark job."""
    starts_by_path = {dump.path: [0] if dump.size else [] for dump in dumps}
    if splits := [
        span
        for dump in dumps
        for span in _build_spans(dump, range(split_bytes, dump.size, split_bytes))
    ]:
        for path, start in _map_spans(
            spark, splits, split_bytes, _find_frame, "path string, start bigint"
        ).collect():
            starts_by_path[path].append(start)
    return {dump: sorted(starts_by_path[dump.path]) for dump in dumps}


def _correct_frame_starts(
    dump: DumpFile, spans: Sequence[_Span], reports: dict[_Span, _SpanReport]
) -> list[int]:
    """Return the span start offsets with false frame boundaries corrected.

    If a span overran its end, the next offset was a false positive and the dump must be read again.
    """
    starts, reached_offset = [], 0
    for span in spans:
        if span.start >= reached_offset:
            starts.append(span.start)
            reached_offset = reports[span].reached or span.end
            if span.end < reached_offset < dump.size:
                starts.append(reached_offset)
    return sorted(set(starts))


def _read_records(
    spark: SparkSession,
    spans: Sequence[_Span],
    reported: Accumulator,
    moves: bool,
    split_bytes: int,
) -> DataFrame:
    """Read the spans' records, repartitioning those from oversized spans so they are parsed in parallel.

    A frame can only be decompressed from its start, so a large frame cannot be split at read time.
    """

    def read(selected_spans: Iterable[_Span]) -> DataFrame:
        return _map_spans(
            spark,
            sorted(selected_spans),
            split_bytes,
            partial(_split_records, reported),
            SCHEMAS["pgn_games"],
        )

    oversized_spans = {
        span for span in spans if span.end - span.start > 4 * split_bytes
    }
    if not oversized_spans:
        return read(spans)
    oversized_df = (
        read(oversized_spans)
        if moves
        else read(oversized_spans).withColumn("pgn", strip_moves(col("pgn")))
    )
    num_partitions = (
        sum(span.end - span.start for span in oversized_spans) // split_bytes
    )
    return read(set(spans) - oversized_spans).unionByName(
        oversized_df.repartition(num_partitions, "dataset", "record_id")
    )


def _map_spans(
    spark: SparkSession,
    spans: Sequence[_Span],
    split_bytes: int,
    reader: Callable[[pa.NativeFile, _Span], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``reader`` to each span, assigning up to roughly ``split_bytes`` of input to each task."""

    def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span in (
            _Span(**row)
            for batch in batches
            for row in batch.drop_columns("task").to_pylist()
        ):
            filesystem, path = arrow_location(span.path)
            with filesystem.open_input_file(path) as file:
                if file.size() < span.end:
                    raise OSError(f"{span.path} changed while it was being read")
                yield from reader(file, span)

    *offsets, total_bytes = accumulate(
        (span.end - span.start for span in spans), initial=0
    )
    num_partitions = max(
        math.ceil(total_bytes / split_bytes), min(len(spans), parallelism(spark)), 1
    )
    rows = (
        (*span, offset * num_partitions // total_bytes)
        for span, offset in zip(spans, offsets)
    )
    spans_df = literal_table(
        spark, rows, "dataset string, path string, start bigint, end bigint, task int"
    )
    return spans_df.repartitionById(num_partitions, "task").mapInArrow(
        read_spans, schema
    )


def _find_frame(file: pa.NativeFile, split: _Span) -> Iterator[pa.RecordBatch]:
    if (start := find_first_frame(file, split.start, split.end)) is not None:
        yield pa.record_batch({"path": [split.path], "start": [start]})


def _split_records(
    reported: Accumulator, file: pa.NativeFile, span: _Span
) -> Iterator[pa.RecordBatch]:
    reader = SpanReader(file, span.start, span.end)
    record_count = 0
    error = None
    try:
        for block in reader:
            chunks = pc.split_pattern(
                [block.decode("utf-8-sig", "replace")], SEPARATOR.decode()
            ).flatten()
            games = pc.binary_join_element_wise(GAME_START, chunks[1:], "")
            records = pc.ascii_trim(pa.concat_arrays([chunks[:1], games]), WHITE_SPACE)
            records = records.filter(pc.not_equal(records, ""))
            record_ids = (
                span.start * _IDS_PER_BYTE + record_count + np.arange(len(records))
            )
            yield pa.record_batch(
                {
                    "record_id": record_ids,
                    "dataset": pa.repeat(span.dataset, len(records)),
                    "pgn": records,
                }
            )
            record_count += len(records)
    except zstandard.ZstdError as exc:
        error = str(exc)
    reported.add([(tuple(span), (reader.reached, record_count, error))])


def _measure_span(file: pa.NativeFile, span: _Span) -> Iterator[pa.RecordBatch]:
    for block in (reader := SpanReader(file, span.start, span.end)):
        event_lines = block.count(SEPARATOR) + block.startswith(GAME_START.encode())
        yield pa.record_batch(
            {
                "dataset": [span.dataset],
                "text_bytes": [len(block)],
                "event_lines": [event_lines],
            }
        )
    if reader.reached != span.end:
        raise OSError(
            f"{span.path} cannot be split at byte {span.end}; measure it with other splits"
        )
