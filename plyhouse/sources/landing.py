"""The landing folder for monthly dumps awaiting ingestion, and its file naming conventions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from plyhouse.runtime import literal_table, materialize
from plyhouse.sources.dumps import SPLIT_BYTES, DumpFile, ScanResult, scan_dumps
from plyhouse.sources.filesystem import Folder

# Dump files are named <dataset><suffix>; monthly datasets are named <prefix>YYYY-MM.
DUMP_SUFFIX = ".pgn.zst"
MONTHLY_PREFIX = "standard_rated_"
EXAMPLE_DATASET = "example_games"
MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"


class LandingFolder:
    """A folder of dumps. ``prefix`` is the publisher's file name prefix, which precedes the month."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        prefix: str = MONTHLY_PREFIX,
        split_bytes: int = SPLIT_BYTES,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.prefix = prefix
        self.split_bytes = split_bytes

    @property
    def path(self) -> str:
        """The folder's fully qualified path."""
        return self.folder.path

    def files(self) -> DataFrame:
        """Return ``file_name, size_bytes`` for all files, regardless of name, without opening them."""
        return literal_table(
            self.spark,
            self.folder.file_sizes().items(),
            "file_name string, size_bytes bigint",
        )

    def dumps(self) -> dict[str, DumpFile]:
        """Return all compressed dumps, keyed by dataset name."""
        sizes = self.folder.file_sizes()
        names = sorted(
            name.removesuffix(DUMP_SUFFIX)
            for name in sizes
            if name.endswith(DUMP_SUFFIX)
        )
        return {
            name: DumpFile(
                name, f"{self.path}/{name}{DUMP_SUFFIX}", sizes[name + DUMP_SUFFIX]
            )
            for name in names
        }

    def monthly_dumps(self) -> dict[str, DumpFile]:
        """Return the dumps whose names start with the prefix."""
        return {
            name: dump
            for name, dump in self.dumps().items()
            if name.startswith(self.prefix)
        }

    def scan(
        self,
        names: Iterable[str] | None = None,
        stage: Callable[[DataFrame], DataFrame] = materialize,
        moves: bool = True,
    ) -> ScanResult:
        """Run ``scan_dumps`` on the named datasets, or on all datasets by default."""
        dumps = self.dumps()
        selected_dumps = (
            dumps.values() if names is None else [dumps[name] for name in names]
        )
        return scan_dumps(self.spark, selected_dumps, stage, moves, self.split_bytes)


def dataset_name(
    month: str | None = None, example: bool = False, prefix: str = MONTHLY_PREFIX
) -> str:
    """Return the dataset name for ``month`` (YYYY-MM) or ``example``. Exactly one must be set."""
    if example == (month is not None):
        raise ValueError("Name either a month or the example dataset.")
    return EXAMPLE_DATASET if example else prefix + month


def shift_month(month: str, offset: int) -> str:
    """Add ``offset`` calendar months to ``month``. Input and output are formatted as YYYY-MM."""
    if not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"{month!r} is not a month of the form YYYY-MM.")
    year, month_index = divmod(int(month[:4]) * 12 + int(month[5:]) - 1 + offset, 12)
    return f"{year:04d}-{month_index + 1:02d}"


def month_range(start_month: str, end_month: str) -> list[str]:
    """Return all calendar months from ``start_month`` to ``end_month``, inclusive."""
    months = []
    month = shift_month(start_month, 0)
    end_month = shift_month(end_month, 0)
    while month <= end_month:
        months.append(month)
        month = shift_month(month, 1)
    return months


def list_archived_files(blocks_df: DataFrame) -> DataFrame:
    """Return the equivalent of ``LandingFolder.files`` for a folder archived as a table of blocks."""
    return blocks_df.groupBy("file_name").agg(
        expr("sum(length(payload)) AS size_bytes")
    )
