"""Write a small number of large files from many parallel tasks.

Each task writes its byte range to a separate part file. The parts are then concatenated under a
temporary name and renamed, so a failed or retried task never exposes a partially written file.
"""

from __future__ import annotations

import itertools
import shutil
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from plyhouse.runtime import literal_table
from plyhouse.sources.filesystem import Folder, arrow_location, validate_file_name

_PART_SCHEMA = (
    "file_name string, block_no bigint, part string, size bigint, items bigint"
)
_COPY_SCHEMA = "draft string, offset bigint, parts array<string>"
_BUFFER_BYTES = 4 << 20


class FilePart(NamedTuple):
    """Part file metadata: output file name, sort position, temporary file name, size in bytes and item count."""

    file_name: str
    block_no: int
    part: str
    size: int
    items: int


def write_files(blocks_df: DataFrame, folder: str) -> dict[str, int]:
    """Write each file's payloads in block order, overwriting existing files, and return total ``items`` per file.

    ``blocks_df`` has columns ``file_name, block_no, payload, items`` and must be range-partitioned and sorted by
    the first two. This spreads large files across tasks and limits the part count to tasks plus files.
    """
    spark = blocks_df.sparkSession
    target = Folder(spark, folder)
    with target.temporary_subfolder() as temp_dir:
        parts = blocks_df.mapInArrow(
            partial(_write_parts, temp_dir), _PART_SCHEMA
        ).collect()
        return assemble_files(
            spark, temp_dir, itertools.starmap(FilePart, parts), target
        )


def assemble_files(
    spark: SparkSession, workshop: str, parts: Iterable[FilePart], target: Folder
) -> dict[str, int]:
    """Concatenate the parts in the temporary directory ``workshop`` and return total ``items`` per file.

    Files are moved to ``target`` only after all of them are complete.
    """
    files = {
        validate_file_name(name): list(group)
        for name, group in itertools.groupby(sorted(parts), attrgetter("file_name"))
    }
    filesystem, root = arrow_location(target.path)
    for name, temp_path in _concat_parts(spark, workshop, files).items():
        filesystem.move(temp_path, f"{root}/{name}")
    return {name: sum(part.items for part in group) for name, group in files.items()}


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over a task's rows, holding one batch in memory at a time."""
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def writes_at_offsets(filesystem: pa.fs.FileSystem) -> bool:
    """Return whether tasks can write to one file concurrently. Local mounts allow it; HDFS and object stores do not."""
    return isinstance(filesystem, LocalFileSystem)


def _write_parts(
    workshop: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = arrow_location(workshop)
    for name, blocks in itertools.groupby(iter_rows(batches), itemgetter("file_name")):
        part = {
            "file_name": name,
            "block_no": 0,
            "part": uuid.uuid4().hex,
            "size": 0,
            "items": 0,
        }
        with filesystem.open_output_stream(
            f"{root}/{part['part']}", buffer_size=_BUFFER_BYTES
        ) as file:
            for block in blocks:
                part["block_no"] = block["block_no"]
                part["size"] += file.write(block["payload"])
                part["items"] += block["items"]
        yield pa.RecordBatch.from_pylist([part])


def _concat_parts(
    spark: SparkSession, workshop: str, files: dict[str, list[FilePart]]
) -> dict[str, str]:
    """Concatenate each file's parts and return the temporary paths by file name.

    If the file system supports neither native concatenation nor concurrent writes, one task copies a file's parts.
    """
    (filesystem, root), folder = arrow_location(workshop), Folder(spark, workshop)
    temp_paths, copy_specs = {}, []
    for name, parts in files.items():
        part_paths, temp_name = [
            f"{root}/{part.part}" for part in parts
        ], uuid.uuid4().hex
        temp_paths[name] = part_paths[0] if len(parts) == 1 else f"{root}/{temp_name}"
        if len(parts) > 1 and folder.can_concatenate():
            folder.concatenate([part.part for part in parts if part.size], temp_name)
        elif len(parts) > 1 and writes_at_offsets(filesystem):
            filesystem.open_output_stream(temp_paths[name]).close()
            offsets = itertools.accumulate((part.size for part in parts), initial=0)
            copy_specs += [
                (temp_paths[name], offset, [path])
                for offset, path in zip(offsets, part_paths)
            ]
        elif len(parts) > 1:
            copy_specs.append((temp_paths[name], None, part_paths))
    if copy_specs:
        literal_table(spark, copy_specs, _COPY_SCHEMA).mapInArrow(
            partial(_copy_parts, workshop), "draft string"
        ).collect()
    return temp_paths


def _copy_parts(
    workshop: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, _ = arrow_location(workshop)
    for temp_path, offset, part_paths in (
        copy_spec.values() for copy_spec in iter_rows(batches)
    ):
        with (
            filesystem.open_output_stream(temp_path)
            if offset is None
            else open(temp_path, "r+b")
        ) as file:
            if offset:
                file.seek(offset)
            for part_path in part_paths:
                with filesystem.open_input_stream(
                    part_path, compression=None
                ) as source:
                    shutil.copyfileobj(source, file, _BUFFER_BYTES)
        yield pa.record_batch({"draft": [temp_path]})
