"""Export PGN records to ``.pgn.zst`` dumps and restore original files from archived blocks."""

from __future__ import annotations

import json
import math

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from plyhouse.runtime import literal_table, parallelism
from plyhouse.sources.archive import SCHEMAS
from plyhouse.sources.assembly import FilePart, assemble_files, write_files
from plyhouse.sources.filesystem import Folder
from plyhouse.sources.landing import DUMP_SUFFIX
from plyhouse.sources.pgn_sink import (
    COMPRESSION_LEVEL,
    SUCCESS_MARKER,
    THREADS,
    PgnSink,
)


def export_dumps(records_df: DataFrame, folder: str, **options: int) -> dict[str, int]:
    """Write ``dataset, pgn`` rows as one dump per dataset and return the game count per file name.

    Records are read once and never shuffled: ``PgnSink``, configured by ``options``, compresses each partition
    in input order. Existing dumps are overwritten only after all new ones are complete.
    """
    spark = records_df.sparkSession
    target = Folder(records_df.sparkSession, folder)
    spark.dataSource.register(PgnSink)
    options.setdefault("threads", _choose_thread_count(records_df))
    with target.temporary_subfolder() as temp_dir:
        records_df.select("dataset", "pgn").write.format(PgnSink.name()).options(
            **options
        ).mode("append").save(temp_dir)
        parts = [
            FilePart(
                part["dataset"] + DUMP_SUFFIX,
                part_index,
                part["name"],
                part["size"],
                part["games"],
            )
            for part_index, part in enumerate(
                json.loads(Folder(spark, temp_dir).read(SUCCESS_MARKER))
            )
        ]
        return assemble_files(spark, temp_dir, parts, target)


def _choose_thread_count(records_df: DataFrame) -> int:
    """Return the number of compression threads per task.

    Extra threads use more memory and only help when there are too few input files to give every core a task.
    """
    return min(
        math.ceil(
            parallelism(records_df.sparkSession) / max(len(records_df.inputFiles()), 1)
        ),
        THREADS,
    )


def export_dump(
    records_df: DataFrame, folder: str, dataset: str, level: int = COMPRESSION_LEVEL
) -> int:
    """Write ``record_id, pgn`` rows to one dump in ID order, even if there are none, and return the game count."""
    file_name = dataset + DUMP_SUFFIX
    sorted_df = records_df.orderBy("record_id").withColumn("dataset", lit(dataset))
    game_count = export_dumps(sorted_df, folder, level=level).get(file_name, 0)
    if not game_count:
        empty_frame = (file_name, 0, zstandard.compress(b"", level))
        restore_files(
            literal_table(
                records_df.sparkSession, [empty_frame], SCHEMAS["dump_blocks"]
            ),
            folder,
        )
    return game_count


def restore_files(blocks_df: DataFrame, folder: str) -> list[str]:
    """Reassemble files from ``file_name, block_no, payload`` rows and return the file names."""
    sort_keys = ["file_name", "block_no"]
    partitioned_df = blocks_df.selectExpr(
        *sort_keys, "payload", "1L AS items"
    ).repartitionByRange(*sort_keys)
    return list(write_files(partitioned_df.sortWithinPartitions(*sort_keys), folder))
