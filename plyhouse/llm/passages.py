"""Co-locate identical windows of a corpus in shards of bounded size, for exact substring deduplication.

A window is a fixed number of symbols (bytes or words). Its *anchor* is its minimizer, the short substring with the
lowest hash, so identical windows have identical anchors. Consecutive windows with the same anchor form one
*passage*, and passages are hash-partitioned by anchor. Every window belongs to exactly one passage and identical
windows always land in the same shard, so each shard can be searched independently.

Two measures prevent skew: frequent passages are deduplicated before each shuffle, and passages with a hot anchor
are exploded into single windows that are partitioned by their full content.
"""

from __future__ import annotations

import math
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from plyhouse.llm import arrays
from plyhouse.llm.bloom import bloom_filter
from plyhouse.llm.corpus import (
    KEY,
    KEY_COLUMNS,
    arrow_schema,
    as_table,
    document_id,
    map_batches,
    map_texts,
    row_key,
    text_bytes,
    rebatch_by_text_size,
)
from plyhouse.runtime import materialize, materialize_with_metrics, releasing_shuffles

# A passage's location: its row key, start symbol and window count. The same four columns form a *mark*, which
# flags windows as duplicates. A mark with zero windows means that some of the row's windows were not searched
# because they duplicate others in the same row.
LOCATION_COLUMNS = [*KEY, "start", "windows"]

_MARK_SCHEMA = f"{KEY_COLUMNS}, start bigint, windows bigint"
_SHUFFLE_BLOCK_SCHEMA = "shard bigint, holds_marks boolean, payload binary"

_BLOCK_BITS = 17
_BLOCK_WINDOWS = 1 << (_BLOCK_BITS - 1)
_SHARDS_PER_TASK = 4

# Size of a sampled text chunk: the default in bytes, and the minimum bytes per symbol of window width.
_STRETCH_BYTES = 4096
_STRETCH_BYTES_PER_SYMBOL = 64

# Lower bound on the load estimate, for when the sample contains too little text.
_MIN_PASSAGES_PER_BYTE = 1 / 40


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and skew-handling settings. None of them affects the result.

    ``passages`` is the number of passages a task holds in memory at once. A task writes to at most ``fan_out``
    destinations; with more shards than that, passages go through several shuffles. A passage is deduplicated once
    it occurs ``copies`` times. An anchor is hot if it has about ``crowd`` or more distinct passages, estimated by
    sampling one in ``sample_one_in`` text chunks.
    """

    passages: int = 300_000
    fan_out: int = 512
    copies: int = 8
    crowd: int = 10_000
    sample_one_in: int = 100


@dataclass(frozen=True)
class Symbols:
    """Texts encoded as symbols: a content-derived integer per symbol, and the offsets of the texts.

    Symbol ``i`` is ``data[edges[i]:edges[i + 1]]``, or byte ``i`` if ``edges`` is None.
    """

    values: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    edges: np.ndarray | None = None

    def bytes_before(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.edges is None else self.edges[positions]

    def content(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of the given symbol spans, which may overlap."""
        starts = self.bytes_before(starts)
        ends = self.bytes_before(ends)
        return arrays.binary_array(
            self.data[arrays.concat_ranges(starts, ends - starts)],
            arrays.lengths_to_offsets(ends - starts),
        )


@dataclass(frozen=True)
class WindowSearch(ABC):
    """Strategy for finding a shard's windows of ``width`` symbols that also occur in a document with a smaller id.

    Passage tables have the ``LOCATION_COLUMNS``, the ``content``, the ``anchor`` position within it, a 32-bit ``tag``
    shared by passages with an identical window, and the ``shard``. They are shuffled as serialized *runs*.
    """

    width: int

    def __post_init__(self):
        if not 1 <= self.width <= _BLOCK_WINDOWS:
            raise ValueError(f"A window has between 1 and {_BLOCK_WINDOWS} symbols.")

    @property
    def anchor_width(self) -> int:
        """Anchor length in symbols. Shorter anchors yield fewer passages; longer ones collide less often."""
        return max(1, self.width // 3)

    @abstractmethod
    def symbols(self, texts: pa.Array) -> Symbols:
        """Encode texts or passage contents as symbols."""

    def arrange(self, passages: pa.Table) -> pa.Table:
        """Sort new passages into run order."""
        return passages

    @abstractmethod
    def pack(self, passages: pa.Table) -> bytes:
        """Serialize passages, already in run order, as a run."""

    @abstractmethod
    def merge(self, runs: list[bytes]) -> pa.Table:
        """Merge several runs into one passage table in run order."""

    @abstractmethod
    def search(self, runs: list[bytes]) -> pa.Table:
        """Return marks for the duplicate windows of a complete shard."""


def remove_duplicate_spans(
    documents: DataFrame, search: WindowSearch, sharding: ShardingConfig
) -> DataFrame:
    """Remove duplicate spans, returning each row's ``doc_id``, ``symbols`` count, removed ``spans`` and ``kept`` bytes."""
    key = row_key(
        ids_repeat=not documents.groupBy(row_key()[0])
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    marks = _mark_duplicate_windows(
        documents.select(*key, text_bytes()), search, sharding
    )
    # The runs dominate disk usage, so release their shuffle files before shuffling the texts.
    with releasing_shuffles(documents.sparkSession):
        grouped = marks.repartition(*KEY).groupBy(KEY)
        marks_by_row = materialize(
            grouped.agg(expr("collect_list(struct(start, windows)) AS marks"))
        )
    return map_texts(
        documents.select(document_id(), *key, text_bytes())
        .join(marks_by_row, KEY, "left")
        .drop(*KEY),
        lambda batch: _remove_marked_spans(batch, search),
        "doc_id bigint, symbols bigint, removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary",
    )


def _mark_duplicate_windows(
    texts: DataFrame, search: WindowSearch, sharding: ShardingConfig
) -> DataFrame:
    num_shards, is_hot = _estimate_load(texts, search, sharding)
    # The stride is the number of shards that share a destination at each shuffle level.
    num_levels = max(1, math.ceil(math.log(num_shards, sharding.fan_out)))
    strides = [
        math.ceil(num_shards ** (1 / num_levels)) ** level
        for level in reversed(range(num_levels))
    ]

    def map_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        tables = _split_into_passages(batches, search, num_shards)
        while passages := _concat_next_tables(tables, sharding.passages):
            passages, marks = _deduplicate_passages(passages, sharding.copies)
            yield _build_mark_block(marks, num_shards)
            hot_mask = is_hot(passages["route"].to_numpy().view(np.uint64))
            outgoing = passages.filter(~hot_mask)
            passages = passages.filter(hot_mask)
            for batch_slice in arrays.batch_slices(
                passages["windows"].to_numpy(), sharding.passages // 4
            ):
                if len(outgoing) > 1.25 * sharding.passages:
                    yield _build_run_blocks(
                        search.arrange(outgoing), search, strides[0]
                    )
                    outgoing = outgoing[:0]
                windows, marks = _deduplicate_passages(
                    _explode_windows(passages[batch_slice], search, num_shards),
                    sharding.copies,
                )
                outgoing = pa.concat_tables([outgoing, windows]).combine_chunks()
                yield _build_mark_block(marks, num_shards)
            outgoing = search.arrange(outgoing)
            yield _build_run_blocks(outgoing, search, strides[0])
            del outgoing
            pa.default_memory_pool().release_unused()

    def make_combiner(stride: int):
        def combine(runs: list[bytes], marks: list[pa.Table]) -> Iterator[Sequence]:
            if runs:
                passages, new_marks = _deduplicate_passages(
                    search.merge(runs), sharding.copies
                )
                marks = [*marks, new_marks]
                yield _build_run_blocks(passages, search, stride)
            yield _build_mark_block(pa.concat_tables(marks), num_shards)

        return combine

    def search_shard(runs: list[bytes], marks: list[pa.Table]) -> Iterator[Sequence]:
        yield _merge_adjacent_marks(
            pa.concat_tables([*marks, search.search(runs)] if runs else marks)
        ).columns

    # Sort the input so a retried task emits the same blocks regardless of the order its rows arrive in.
    blocks = map_batches(
        texts.sortWithinPartitions(KEY), map_to_blocks, _SHUFFLE_BLOCK_SCHEMA
    )
    for stride, next_stride in zip(strides, strides[1:]):
        blocks = _shuffle_and_apply(
            blocks,
            num_shards,
            stride,
            make_combiner(next_stride),
            _SHUFFLE_BLOCK_SCHEMA,
        )
    return _shuffle_and_apply(blocks, num_shards, 1, search_shard, _MARK_SCHEMA)


def _estimate_load(
    texts: DataFrame, search: WindowSearch, sharding: ShardingConfig
) -> tuple[int, Callable[[np.ndarray], np.ndarray]]:
    """Sample the texts to estimate the shard count and build a predicate matching the routes of hot anchors.

    Only distinct passages make an anchor hot, since duplicates are removed anyway. The predicate is a Bloom filter,
    so it scales to any number of anchors. A false positive is exploded into windows too, with the same result.
    """
    sampled = map_batches(
        _sample_text_chunks(
            texts,
            max(_STRETCH_BYTES, _STRETCH_BYTES_PER_SYMBOL * search.width),
            sharding.sample_one_in,
        ),
        lambda batches: (
            table.select(["route", "content", "windows"]).columns
            for table in _split_into_passages(batches, search, 1)
        ),
        "route bigint, content binary, windows bigint",
    )
    is_hot = col("different") * sharding.sample_one_in >= sharding.crowd
    anchor_stats, sampled_load, hot_count = materialize_with_metrics(
        sampled.groupBy("route", xxhash64("content"), "windows")
        .count()
        .groupBy("route")
        .agg(
            count("*").alias("different"),
            F.sum("count").alias("passages"),
            F.sum("windows").alias("windows"),
        ),
        F.sum(when(is_hot, col("windows")).otherwise(col("passages"))),
        count_if(is_hot),
    )
    (total_bytes,) = texts.agg(F.sum(F.length("text"))).first()
    num_passages = max(
        (sampled_load or 0) * sharding.sample_one_in,
        (total_bytes or 0) * _MIN_PASSAGES_PER_BYTE,
    )
    return int(num_passages / sharding.passages) + 1, bloom_filter(
        anchor_stats.filter(is_hot), "route", hot_count
    )


def _sample_text_chunks(texts: DataFrame, length: int, interval: int) -> DataFrame:
    """Sample one in every ``interval`` text chunks. Unlike row sampling, this cannot miss a very long text."""
    first = pmod(xxhash64(*KEY), lit(interval)) * length
    last = F.length("text").cast("bigint") - 1
    starts = explode(
        sequence(first, last, lit(interval * length).cast("bigint"))
    ).alias("start")
    chunk = substring("text", col("start").cast("int") + 1, length).alias("text")
    return texts.filter(first <= last).select("*", starts).select(*KEY, chunk)


def _shuffle_and_apply(
    blocks: DataFrame, num_shards: int, stride: int, func, ddl: str
) -> DataFrame:
    """Shuffle blocks into shard-sized groups and apply ``func(runs, marks)`` to each.

    Blocks whose destination covers ``stride`` shards are spread over that many groups.
    """
    schema = arrow_schema(ddl)

    def process_group(group: pa.Table) -> pa.Table:
        holds_marks = group["holds_marks"].to_numpy()
        runs, marks = (
            sorted(group["payload"].filter(mask).to_pylist())
            for mask in (~holds_marks, holds_marks)
        )
        marks = [unpack_runs([payload], LOCATION_COLUMNS)[0] for payload in marks]
        return pa.concat_tables(
            as_table(columns, schema) for columns in func(runs, marks)
        )

    group_id = expr(
        f"int(shard + pmod(crc32(payload), least({stride}, {num_shards} - shard)))"
    )
    num_partitions = max(num_shards // _SHARDS_PER_TASK, min(num_shards, 64))
    return (
        blocks.withColumn("group", group_id)
        .repartitionById(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(process_group, ddl)
    )


def _split_into_passages(
    batches: Iterable[pa.RecordBatch], search: WindowSearch, num_shards: int
) -> Iterator[pa.Table]:
    """Split the texts into passages and yield them as small tables."""
    width = search.width
    position_mask = (1 << _BLOCK_BITS) - 1
    for batch in rebatch_by_text_size(batches):
        symbols = search.symbols(batch["text"])
        ids, variants = (batch[name].to_numpy() for name in KEY)
        for base in range(0, len(symbols.values) - width + 1, _BLOCK_WINDOWS):
            hashes = arrays.window_hashes(
                symbols.values[base : base + _BLOCK_WINDOWS + width - 1],
                search.anchor_width,
            )
            sort_keys = (hashes << _BLOCK_BITS) | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = arrays.window_minima(
                sort_keys, width - search.anchor_width + 1
            )
            boundaries = np.flatnonzero(arrays.changes(minimizers))
            anchors = base + (minimizers[boundaries] & position_mask).view(np.int64)
            # Drop windows that extend beyond the text containing their anchor.
            rows = np.searchsorted(symbols.offsets, anchors, "right") - 1
            starts = np.maximum(base + boundaries, symbols.offsets[rows])
            ends = np.minimum(
                base + np.r_[boundaries[1:], len(minimizers)],
                symbols.offsets[rows + 1] - width + 1,
            )
            rows, starts, ends, anchors = (
                column[starts < ends] for column in (rows, starts, ends, anchors)
            )
            location = [
                ids[rows],
                variants[rows],
                starts - symbols.offsets[rows],
                ends - starts,
            ]
            content = symbols.content(starts, ends + width - 1)
            yield _build_passage_table(
                location,
                content,
                anchors - starts,
                arrays.mix64(hashes[anchors - base]),
                num_shards,
            )


def _explode_windows(
    passages: pa.Table, search: WindowSearch, num_shards: int
) -> pa.Table:
    """Explode passages into one passage per window, routed by a hash of its full content."""
    symbols = search.symbols(passages["content"])
    ids, variants, starts, windows = (
        passages[name].to_numpy() for name in LOCATION_COLUMNS
    )
    rows = np.repeat(np.arange(len(windows)), windows)
    shifts = arrays.concat_ranges(np.zeros_like(windows), windows)
    content = symbols.content(
        symbols.offsets[rows] + shifts, symbols.offsets[rows] + shifts + search.width
    )
    data, offsets = arrays.buffers(content)
    location = [ids[rows], variants[rows], starts[rows] + shifts, np.ones_like(rows)]
    return _build_passage_table(
        location,
        content,
        np.zeros_like(rows),
        arrays.hash_spans(data, offsets[:-1], offsets[1:]),
        num_shards,
    )


def _build_passage_table(
    place: Sequence,
    content: pa.Array,
    anchors: np.ndarray,
    routes: np.ndarray,
    num_shards: int,
) -> pa.Table:
    routing = {
        "route": routes,
        "tag": routes & 0xFFFFFFFF,
        "shard": (routes >> 32) % num_shards,
    }
    signed = {name: values.view(np.int64) for name, values in routing.items()}
    return pa.table(
        {
            **dict(zip(LOCATION_COLUMNS, place)),
            "content": content,
            "anchor": anchors,
            **signed,
        }
    )


def _concat_next_tables(tables: Iterator[pa.Table], min_rows: int) -> pa.Table | None:
    """Concatenate tables until ``min_rows`` is reached or the iterator is exhausted. Return None if none are left."""
    buffered = []
    while min_rows > 0 and (table := next(tables, None)) is not None:
        buffered.append(table)
        min_rows -= len(table)
    return pa.concat_tables(buffered).combine_chunks() if buffered else None


def _deduplicate_passages(passages: pa.Table, copies: int) -> tuple[pa.Table, pa.Table]:
    """Deduplicate passages that occur at least ``copies`` times, keeping the first in the earliest document.

    Return the remaining passages and marks for the dropped ones.
    """
    codes, ids, variants = arrays.factorize(passages["content"]), *(
        passages[name].to_numpy() for name in KEY
    )
    frequent = np.flatnonzero(np.bincount(codes)[codes] >= copies)
    frequent = frequent[
        np.lexsort((variants[frequent], ids[frequent], codes[frequent]))
    ]
    in_later_doc = ids[frequent] > arrays.transform_by_group(
        np.minimum, ids[frequent], codes[frequent]
    )
    repeats_in_row = ~(
        in_later_doc
        | arrays.changes(codes[frequent])
        | arrays.changes(variants[frequent])
    )
    keep_mask = np.ones(len(passages), bool)
    keep_mask[frequent[in_later_doc | repeats_in_row]] = False
    windows = passages["windows"].to_numpy()[frequent] * in_later_doc
    return passages.filter(keep_mask), build_marks(
        passages,
        frequent[in_later_doc | repeats_in_row],
        0,
        windows[in_later_doc | repeats_in_row],
    )


def build_marks(
    passages: pa.Table,
    rows: np.ndarray,
    shifts: np.ndarray | int,
    num_windows: np.ndarray | int = 1,
) -> pa.Table:
    """Build marks covering ``num_windows`` windows of the passages at ``rows``, skipping the first ``shifts``."""
    ids, variants, starts = (
        passages[name].to_numpy()[rows] for name in LOCATION_COLUMNS[:3]
    )
    return pa.table(
        [ids, variants, starts + shifts, np.zeros_like(starts) + num_windows],
        names=LOCATION_COLUMNS,
    )


def _merge_adjacent_marks(marks: pa.Table) -> pa.Table:
    """Merge contiguous marks to reduce the row count."""
    ids, variants, starts, windows = (
        marks[name].to_numpy() for name in LOCATION_COLUMNS
    )
    starts = np.where(windows > 0, starts, -1)
    order = np.lexsort((starts, variants, ids))
    ids, variants, starts, windows = (
        column[order] for column in (ids, variants, starts, windows)
    )
    is_start = (
        arrays.changes(ids)
        | arrays.changes(variants)
        | (starts != np.roll(starts + windows, 1))
    )
    windows = np.add.reduceat(windows, np.flatnonzero(is_start))
    return pa.table(
        [ids[is_start], variants[is_start], starts[is_start], windows],
        names=LOCATION_COLUMNS,
    )


def _build_run_blocks(
    passages: pa.Table, search: WindowSearch, stride: int
) -> Sequence:
    """Build one run per destination, keyed by the destination's first shard. Order is preserved within each run."""
    destinations = passages["shard"].to_numpy() // stride * stride
    order = np.argsort(destinations, kind="stable")
    run_starts = np.flatnonzero(arrays.changes(destinations[order]))
    runs = [
        search.pack(passages.take(rows)) for rows in np.split(order, run_starts)[1:]
    ]
    return destinations[order[run_starts]], np.zeros(len(runs), bool), runs


def _build_mark_block(marks: pa.Table, num_shards: int) -> Sequence:
    """Serialize marks as a shuffle block. Any shard will do, since marks only pass through the remaining shuffles."""
    payload = pack_run(_merge_adjacent_marks(marks), np.zeros(0, np.uint8))
    return [zlib.crc32(payload) % num_shards], [True], [payload]


def pack_run(int_table: pa.Table, text: np.ndarray) -> bytes:
    """Serialize and compress integer columns and text. Integers are stored as byte planes, omitting all-zero planes."""
    values = np.array([column.to_numpy() for column in int_table.columns], "<i8")
    plane_mask = (
        np.bitwise_or.reduce(values, axis=1, initial=1).view(np.uint8).reshape(-1, 8)
        > 0
    )
    planes = (
        values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1)[plane_mask]
    )
    compressed = zstandard.compress(plane_mask.tobytes() + planes.tobytes(), 1)
    return (
        len(compressed).to_bytes(8) + compressed + zstandard.compress(text.tobytes(), 2)
    )


def unpack_runs(
    runs: Sequence[bytes], names: Sequence[str]
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Deserialize runs, returning their concatenated columns, concatenated text and the row offset of each run."""
    int_columns, texts = [], []
    for run in runs:
        text_start = 8 + int.from_bytes(run[:8])
        plane_mask, planes = np.split(
            np.frombuffer(zstandard.decompress(run[8:text_start]), np.uint8),
            [8 * len(names)],
        )
        plane_mask, planes = plane_mask.reshape(-1, 8) > 0, planes.reshape(
            np.count_nonzero(plane_mask), -1
        )
        values = np.zeros((len(names), planes.shape[1], 8), np.uint8)
        values.transpose(0, 2, 1)[plane_mask] = planes
        int_columns.append(values.view("<i8")[:, :, 0])
        texts.append(np.frombuffer(zstandard.decompress(run[text_start:]), np.uint8))
    offsets = arrays.lengths_to_offsets(
        np.array([columns.shape[1] for columns in int_columns])
    )
    return (
        pa.table(list(np.concatenate(int_columns, axis=1)), names=list(names)),
        np.concatenate(texts),
        offsets,
    )


def _remove_marked_spans(batch: pa.RecordBatch, search: WindowSearch) -> Sequence:
    symbols = search.symbols(batch["text"])
    rows, starts, ends = _marked_spans(batch["marks"], symbols, search.width)
    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    byte_starts, byte_ends = (
        symbols.bytes_before(symbols.offsets[rows] + bound) for bound in (starts, ends)
    )
    remaining_text = arrays.binary_array(
        symbols.data[~arrays.span_mask(len(symbols.data), byte_starts, byte_ends)],
        symbols.bytes_before(symbols.offsets)
        - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    return (
        batch["doc_id"],
        np.diff(symbols.offsets),
        arrays.sums(ends - starts, span_offsets),
        spans,
        remaining_text,
    )


def _marked_spans(
    marks: pa.Array, symbols: Symbols, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each maximal symbol span covered by duplicate windows, in sorted order."""
    rows = np.repeat(
        np.arange(len(marks)), pc.list_value_length(marks).fill_null(0).to_numpy()
    )
    starts, windows = (field.to_numpy() for field in marks.flatten().flatten())
    # Pad each text by one position so that spans of adjacent texts are not merged.
    padded_offsets = symbols.offsets + np.arange(len(symbols.offsets))
    first_windows = [(padded_offsets[rows] + starts)[windows > 0]]
    last_windows = [first_windows[0] + windows[windows > 0] - 1]
    for row in np.intersect1d(rows[windows == 0], rows[windows > 0]):
        mask = (rows == row) & (windows > 0)
        first_windows.append(
            padded_offsets[row]
            + _find_unmarked_duplicates(
                symbols, row, starts[mask], windows[mask], width
            )
        )
        last_windows.append(first_windows[-1])
    starts, ends = arrays.merge_spans(
        np.concatenate(first_windows), np.concatenate(last_windows) + width
    )
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    return rows, starts - padded_offsets[rows], ends - padded_offsets[rows]


def _find_unmarked_duplicates(
    symbols: Symbols, row: int, starts: np.ndarray, windows: np.ndarray, width: int
) -> np.ndarray:
    """Return the positions of a row's unmarked windows that are identical to a marked one.

    Exact ranking needs many times the windows' size in memory, so it is limited to candidates whose hash occurs
    among both marked and unmarked windows.
    """
    values = symbols.values[symbols.offsets[row] : symbols.offsets[row + 1]]
    blocks = (
        values[i : i + _BLOCK_WINDOWS + width - 1]
        for i in range(0, len(values) - width + 1, _BLOCK_WINDOWS)
    )
    hashes = np.concatenate(
        [arrays.window_hashes(block, width).astype(np.uint32) for block in blocks]
    )
    is_marked = arrays.span_mask(
        len(hashes), *arrays.merge_spans(starts, starts + windows)
    )
    marked = np.sort(hashes[is_marked])
    unmarked = np.sort(hashes[~is_marked])
    shared_hashes = marked[
        np.searchsorted(unmarked, marked) < np.searchsorted(unmarked, marked, "right")
    ]
    candidates = np.flatnonzero(
        pc.is_in(pa.array(hashes), pa.array(shared_hashes)).to_numpy(False)
    )
    if not len(candidates):
        return candidates
    span_starts, span_ends = arrays.merge_spans(candidates, candidates + width)
    positions = symbols.offsets[row] + arrays.concat_ranges(
        span_starts, span_ends - span_starts
    )
    ranks = arrays.window_ranks(
        arrays.factorize(symbols.content(positions, positions + 1)), width
    )
    candidate_ranks = ranks[
        np.searchsorted(positions, symbols.offsets[row] + candidates)
    ]
    return candidates[
        ~is_marked[candidates]
        & np.isin(candidate_ranks, candidate_ranks[is_marked[candidates]])
    ]
