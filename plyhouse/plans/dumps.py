"""Jobs that list, read, compare, sample and export dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from plyhouse.operators import inventory, quality, sampling
from plyhouse.plans.workspace import open_landing
from plyhouse.runtime import literal_table, materialize, scratch_folder
from plyhouse.sources.archive import read_table
from plyhouse.sources.dumps import measure_dumps
from plyhouse.sources.export import export_dumps
from plyhouse.sources.landing import (
    DUMP_SUFFIX,
    EXAMPLE_DATASET,
    LandingFolder,
    list_archived_files,
    dataset_name,
    month_range,
)

AS_OF_MONTH = "2025-01"


def dump_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the monthly dumps and incomplete downloads in the landing folder, with their sizes."""
    return inventory.list_dumps(open_landing(spark, folder).files())


def latest_dump(
    spark: SparkSession, folder: str, as_of: str = AS_OF_MONTH
) -> DataFrame:
    """Return the latest monthly dump as of the given month."""
    return inventory.get_latest_dump(
        list_archived_files(read_table(spark, folder, "dump_blocks")), as_of
    )


def ingest_guard(
    spark: SparkSession, folder: str, first: str = "2021-01", last: str = AS_OF_MONTH
) -> DataFrame:
    """Check whether the example dump and each month in a range can be ingested, without writing anything."""
    files = list_archived_files(read_table(spark, folder, "dump_blocks"))
    requested = [EXAMPLE_DATASET, *map(dataset_name, month_range(first, last))]
    return inventory.check_ingest(
        files, read_table(spark, folder, "datasets"), requested
    )


def pgn_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return one PGN record per game from all readable dumps. Unreadable dumps are logged by name and skipped."""
    return open_landing(spark, folder).scan().rows.select("dataset", "pgn")


def dump_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find dumps that share games. Ingestion only checks dataset names, so it would load these as duplicates."""
    scan = open_landing(spark, folder).scan(
        stage=lambda pgn_df: materialize(quality.game_sites(pgn_df)), moves=False
    )
    return quality.count_duplicate_games(scan.rows)


def example_dataset(
    spark: SparkSession, folder: str, sample_size: int = 1000, as_of: str = AS_OF_MONTH
) -> DataFrame:
    """Write a sample of the latest dump as the example dump, and return the games read back from it."""
    landing = open_landing(spark, folder)
    source_file = sampling.write_example_dump(landing, as_of, sample_size)
    return landing.scan([EXAMPLE_DATASET]).rows.select(
        lit(source_file).alias("source_file"), "pgn"
    )


def pgn_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export PGN records as one compressed dump per dataset, and read each file back to measure its size."""
    export_folder = LandingFolder(spark, target or scratch_folder(spark, "export"))
    game_counts = export_dumps(
        read_table(spark, folder, "pgn_games"), export_folder.path
    )
    exported_dumps = (
        dump
        for name, dump in export_folder.dumps().items()
        if name + DUMP_SUFFIX in game_counts
    )
    sizes = measure_dumps(spark, exported_dumps).withColumn(
        "file_name", concat("dataset", lit(DUMP_SUFFIX))
    )
    counts = literal_table(spark, game_counts.items(), "file_name string, games bigint")
    return counts.join(sizes.drop("dataset"), "file_name")
