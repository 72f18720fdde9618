"""The ``pgn`` output format, in which each task compresses its partition of games into zstd frames.

    spark.dataSource.register(PgnSink)
    df.write.format("pgn").option("level", 10).mode("append").save("hdfs:///exports")

Input requires ``dataset`` and ``pgn`` columns. Each dataset gets a subfolder of part files, which are valid dumps
and can be concatenated into one. Tasks write to a temporary directory. Commit moves the parts from successful
attempts to their final paths and lists them in ``SUCCESS_MARKER``; abort deletes the temporary output.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import pairwise
from threading import Semaphore

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from plyhouse.functions.headers import WHITE_SPACE
from plyhouse.sources.filesystem import arrow_location, validate_file_name
from plyhouse.sources.landing import DUMP_SUFFIX

COMPRESSION_LEVEL = 20

# Uncompressed bytes per frame: large enough to compress well, small enough for a scan to split the file evenly.
FRAME_TEXT_BYTES = 4 << 20
_FRAMES_PER_PART = 16

# Trimming and grouping copy the text several times, so batches are processed in slices of about this size.
_SLICE_BYTES = 1 << 20

# Compression threads per task. Each allocates zstd tables many times the size of a frame.
THREADS = 4

SUCCESS_MARKER = "_SUCCESS"


class PgnSink(DataSource):
    """Data source that writes zstd-compressed PGN.

    Options: ``level`` (zstd level), ``frame_bytes`` (uncompressed bytes per frame) and ``threads``
    (compression threads per task).
    """

    @classmethod
    def name(cls) -> str:
        return "pgn"

    def writer(self, schema: StructType, overwrite: bool) -> PgnWriter:
        if overwrite or not {"dataset", "pgn"} <= set(schema.names):
            raise ValueError(
                "The format pgn takes the columns dataset and pgn, and only appends."
            )
        option_names = (
            name for name in ("level", "frame_bytes", "threads") if name in self.options
        )
        return PgnWriter(
            self.options["path"],
            **{name: int(self.options[name]) for name in option_names},
        )


@dataclass
class PgnCommitMessage(WriterCommitMessage):
    """A task attempt's directory and the ``dataset, name, size, games`` of each part, in write order."""

    attempt: str
    parts: list[dict]


@dataclass
class _PartBuffer:
    """Buffer for one part file: the frames submitted for compression and the text that does not yet fill a frame."""

    games: int = 0
    frames: list[Future[bytes]] = field(default_factory=list)
    text: bytearray = field(default_factory=bytearray)


@dataclass
class PgnWriter(DataSourceArrowWriter):
    """Write trimmed PGN records in input order, each followed by a blank line. Null and blank records are skipped."""

    folder: str
    level: int = COMPRESSION_LEVEL
    frame_bytes: int = FRAME_TEXT_BYTES
    threads: int = THREADS
    job: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self) -> None:
        if self.frame_bytes < 1:
            raise ValueError("A frame holds at least one byte of text.")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> PgnCommitMessage:
        """Buffer the task's records and write one part file per dataset on each flush."""
        filesystem, temp_dir = self._workshop()
        message = PgnCommitMessage(f"{temp_dir}/{uuid.uuid4().hex}", [])
        partition_id = TaskContext.get().partitionId()
        filesystem.create_dir(message.attempt)
        with ThreadPoolExecutor(self.threads) as pool:
            for part_index, (dataset, part) in enumerate(self._parts(iterator, pool)):
                with filesystem.open_output_stream(
                    f"{message.attempt}/{part_index}"
                ) as file:
                    size = sum(file.write(frame.result()) for frame in part.frames)
                name = f"{validate_file_name(dataset)}/part-{partition_id:07d}-{part_index:05d}-{self.job}{DUMP_SUFFIX}"
                message.parts.append(
                    {
                        "dataset": dataset,
                        "name": name,
                        "size": size,
                        "games": part.games,
                    }
                )
        return message

    def commit(self, messages: list[PgnCommitMessage]) -> None:
        """Move parts to their final paths and write the success marker. No part data passes through the driver."""
        filesystem, root = arrow_location(self.folder)
        parts = sorted(
            (part for message in messages for part in message.parts),
            key=lambda part: part["name"],
        )
        for folder in {root, *(f"{root}/{part['dataset']}" for part in parts)}:
            filesystem.create_dir(folder)
        for message in messages:
            for part_index, part in enumerate(message.parts):
                filesystem.move(
                    f"{message.attempt}/{part_index}", f"{root}/{part['name']}"
                )
        with filesystem.open_output_stream(f"{root}/{SUCCESS_MARKER}") as marker_file:
            marker_file.write(json.dumps(parts).encode())
        self._clear_workshop()

    def abort(self, messages: list[PgnCommitMessage | None]) -> None:
        self._clear_workshop()

    def _workshop(self) -> tuple[pa.fs.FileSystem, str]:
        return arrow_location(f"{self.folder}/_temporary-{self.job}")

    def _clear_workshop(self) -> None:
        """Delete this job's temporary directory, including any output from failed attempts."""
        filesystem, temp_dir = self._workshop()
        with suppress(FileNotFoundError):
            filesystem.delete_dir(temp_dir)

    def _parts(
        self, batches: Iterable[pa.RecordBatch], pool: ThreadPoolExecutor
    ) -> Iterator[tuple[str, _PartBuffer]]:
        """Yield ``(dataset, part)`` pairs, compressing frames as they fill. Reading blocks while all threads are busy."""
        parts = defaultdict(_PartBuffer)
        buffered_bytes = 0
        free_threads = Semaphore(self.threads)

        def submit_frames(part: _PartBuffer, min_bytes: int) -> None:
            while len(part.text) >= min_bytes:
                free_threads.acquire()
                part.frames.append(
                    pool.submit(self._compress, part.text[: self.frame_bytes])
                )
                part.frames[-1].add_done_callback(lambda _: free_threads.release())
                del part.text[: self.frame_bytes]

        def flush_parts() -> list[tuple[str, _PartBuffer]]:
            for part in parts.values():
                submit_frames(part, 1)
            return [(dataset, parts.pop(dataset)) for dataset in list(parts)]

        for batch in map(_normalize_batch, _slice_batches(batches)):
            for dataset, game_count, text in _group_by_dataset(batch):
                parts[dataset].games += game_count
                parts[dataset].text += text
                buffered_bytes += len(text)
                submit_frames(parts[dataset], self.frame_bytes)
            if buffered_bytes >= _FRAMES_PER_PART * max(self.frame_bytes, _SLICE_BYTES):
                yield from flush_parts()
                buffered_bytes = 0
        yield from flush_parts()

    def _compress(self, text: bytearray) -> bytes:
        """Compress text into one frame. The result is copied because zstd returns a buffer as large as the input."""
        return bytes(
            memoryview(
                zstandard.ZstdCompressor(
                    level=self.level, write_checksum=True
                ).compress(text)
            )
        )


def _normalize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    trimmed = pc.ascii_trim(batch["pgn"].cast(pa.string()), WHITE_SPACE)
    normalized = pa.record_batch(
        {
            "dataset": batch["dataset"],
            "pgn": pc.binary_join_element_wise(trimmed, "", "\n\n"),
        }
    )
    return normalized.filter(pc.not_equal(trimmed, ""))


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["pgn"].cast(pa.string())).fill_null(0).to_numpy()
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1, len(batch)]
        ):
            yield batch[start:end]


def _group_by_dataset(batch: pa.RecordBatch) -> list[tuple[str, int, pa.Buffer]]:
    """Return the name, game count and concatenated PGN text of each dataset in the batch."""
    groups = (
        pa.Table.from_batches([batch])
        .group_by("dataset", use_threads=False)
        .aggregate([("pgn", "list")])
    )
    game_counts = pc.list_value_length(groups["pgn_list"])
    texts = pc.binary_join(groups["pgn_list"], "")
    return list(
        zip(
            groups["dataset"].to_pylist(),
            game_counts.to_pylist(),
            (text.as_buffer() for text in texts),
        )
    )
