"""Store maintenance jobs: purge invalid games, normalize opening names and repair datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from plyhouse.operators import inventory, maintenance
from plyhouse.plans.workspace import open_landing, open_store
from plyhouse.runtime import literal_table


def games_purge(
    spark: SparkSession, folder: str, condition: str = maintenance.IS_INVALID_GAME
) -> DataFrame:
    """Delete invalid games, and report the deleted and remaining counts per dataset."""
    store = open_store(spark, folder)
    deleted_counts = maintenance.delete_games(store, condition)
    after = inventory.dataset_totals(
        **store.tables(), orphans=True, white_elo_sum=F.sum("white_elo")
    )
    deletions = literal_table(
        spark, deleted_counts.items(), "dataset_id bigint, deleted_games bigint"
    )
    return (
        after.drop("ingested_at")
        .join(deletions, "dataset_id", "left")
        .fillna(0, ["deleted_games"])
    )


def opening_names_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize opening names, and list each stored opening with its counts of merged spellings and updated games."""
    store = open_store(spark, folder)
    merge_stats = maintenance.normalize_opening_names(store).groupBy(
        col("standard").alias("opening")
    )
    merge_stats = merge_stats.agg(
        count("*").alias("merged_spellings"), F.sum("games").alias("respelled_games")
    )
    game_counts = store.games().groupBy("opening").agg(count("*").alias("games"))
    return game_counts.join(merge_stats, "opening", "left").fillna(
        0, ["merged_spellings", "respelled_games"]
    )


def store_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Reload, recount or delete each dataset that fails the audit, and return its audit results before and after.

    The post-repair columns are null for deleted datasets.
    """
    store = open_store(spark, folder)
    before = maintenance.repair(
        store, open_landing(spark, folder), accept_losses=True
    ).selectExpr(
        "dataset_id",
        "name",
        "state AS state_before",
        "stored_games AS games_before",
        "remedy",
    )
    after = inventory.audit_counts(**store.tables()).selectExpr(
        "name", "state AS state_after", "stored_games AS games_after", "game_count"
    )
    return before.join(after, "name", "left").select(
        *before.columns, *after.columns[1:]
    )
