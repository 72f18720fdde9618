"""Dataset lifecycle jobs: ingest, reload, list, audit and delete datasets in the store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from plyhouse.features import TERMINATION, WHITE_RATING_DIFF
from plyhouse.functions import measures
from plyhouse.operators import ingest, inventory, openings
from plyhouse.operators.ingest import Outcome
from plyhouse.plans.workspace import open_landing, open_store
from plyhouse.runtime import literal_table, materialize, scratch_folder
from plyhouse.sources.archive import read_table
from plyhouse.sources.filesystem import Folder
from plyhouse.sources.landing import EXAMPLE_DATASET, LandingFolder, dataset_name
from plyhouse.sources.store import GameStore
from plyhouse.streaming.ingest import DumpWatcher

STORE_SUMMARY = """
WITH stored AS (
    SELECT dataset_id, count(*) AS games, sum(white_elo) AS white_elo FROM IDENTIFIER(:games) GROUP BY dataset_id
)
SELECT
    count(id) AS dataset_rows,
    nvl(sum(games), 0) AS game_rows,
    nvl(sum(game_count), 0) AS recorded_games,
    nvl(sum(white_elo), 0) AS white_elo_sum,
    nvl(sum(games) FILTER (WHERE id IS NULL), 0) AS orphan_games
FROM IDENTIFIER(:datasets) FULL JOIN stored ON dataset_id = id
"""


def ingest_month(spark: SparkSession, folder: str, month: str = "2024-12") -> DataFrame:
    """Ingest one monthly dump and return the newly stored games. The result is empty if the dump is rejected."""
    store = open_store(spark, folder)
    outcome = ingest.ingest(store, open_landing(spark, folder), month)
    new_dataset = (
        store.find(dataset_name(month)) if outcome is Outcome.INGESTED else None
    )
    games = store.games().filter(col("dataset_id") == (new_dataset and new_dataset.id))
    return games.select(
        lit(dataset_name(month)).alias("dataset"),
        lit(new_dataset and new_dataset.game_count).cast("bigint").alias("game_count"),
        *(feature.column for feature in store.features),
    )


def ingest_example(
    spark: SparkSession,
    folder: str,
    dataset_names: Sequence[str] = (
        EXAMPLE_DATASET,
        EXAMPLE_DATASET,
        dataset_name("2025-01"),
    ),
) -> DataFrame:
    """Try to ingest each dataset in order, and report the outcome and store state after each attempt."""
    store = open_store(spark, folder)
    landing = open_landing(spark, folder)

    def try_ingest(attempt: int, name: str) -> DataFrame:
        outcome = ingest.ingest_datasets(store, landing, [name])[name]
        labels = {"attempt": attempt, "dataset": name, "outcome": str(outcome)}
        status = inventory.dataset_status(store, name).drop("registered")
        return status.select(
            *(lit(value).alias(label) for label, value in labels.items()), "*"
        )

    return reduce(
        DataFrame.union,
        (try_ingest(attempt, name) for attempt, name in enumerate(dataset_names, 1)),
    )


def _backfill(
    spark: SparkSession, folder: str
) -> tuple[GameStore, dict[str, Outcome], list[int]]:
    store = open_store(spark, folder)
    outcomes = ingest.backfill(store, open_landing(spark, folder))
    new_dataset_ids = [
        dataset.id
        for dataset in store.catalog()
        if outcomes.get(dataset.name) is Outcome.INGESTED
    ]
    return store, outcomes, new_dataset_ids


def ingest_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the monthly dumps missing from the store, and report each file's outcome and number of games added."""
    store, outcomes, new_dataset_ids = _backfill(spark, folder)
    is_complete = " AND ".join(
        f"{feature.column} IS NOT NULL" for feature in store.features
    )
    totals = inventory.dataset_totals(
        store.datasets(),
        store.games().filter(col("dataset_id").isin(new_dataset_ids)),
        white_wins=expr("count_if(result = 2)"),
        complete_games=expr(f"count_if({is_complete})"),
    )
    return totals.join(
        literal_table(spark, outcomes.items(), "name string, outcome string"), "name"
    ).selectExpr(
        "name AS dataset",
        "outcome",
        "game_count",
        "stored_games AS games_added",
        "white_wins",
        "complete_games",
    )


def ingest_then_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all new months, then rank openings for White across the whole store, with a count of new games in each."""
    store, _, new_dataset_ids = _backfill(spark, folder)
    new_games = count_if(col("dataset_id").isin(new_dataset_ids)).alias("new_games")
    results = store.games().groupBy("opening").agg(*measures.result_counts(), new_games)
    return openings.best_for_white(
        results.select(*results.columns[:-1], measures.white_win_rate(), "new_games")
    )


def ingest_incremental(
    spark: SparkSession, folder: str, num_batches: int = 2
) -> DataFrame:
    """Ingest the archive's files incrementally and return totals per dataset.

    Files are moved into a watched landing folder in batches, and the watcher is restarted for each batch.
    """
    root = Folder(spark, scratch_folder(spark, "watch"))
    staged_files = sorted(
        open_landing(spark, folder, f"{root.path}/waiting").folder.file_sizes()
    )
    store = open_store(spark, folder)
    landing = LandingFolder(spark, f"{root.path}/landing")
    landing.folder.create()
    for batch_index in range(num_batches):
        for name in staged_files[batch_index::num_batches]:
            root.rename(f"waiting/{name}", f"landing/{name}")
        DumpWatcher(store, landing, root.path).watch()
    totals = inventory.dataset_totals(
        store.datasets(), store.games(), white_wins=expr("count_if(result = 2)")
    )
    return totals.selectExpr(
        "name AS dataset", "game_count", "stored_games", "white_wins"
    )


def dataset_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Reload every registered dataset that has a readable dump, and compare the store before and after."""
    store = open_store(spark, folder)
    before = materialize(
        inventory.dataset_totals(**store.tables()).selectExpr(
            "name", "stored_games AS games_before"
        )
    )
    is_replaced = col("name").isin(
        ingest.reload_datasets(store, open_landing(spark, folder))
    )
    after = inventory.dataset_totals(**store.tables(), white_elo_sum=F.sum("white_elo"))
    comparison = after.join(before, "name").withColumn("replaced", is_replaced)
    return comparison.selectExpr(
        "name AS dataset",
        "replaced",
        "games_before",
        "stored_games AS games_after",
        "game_count",
        "white_elo_sum",
    )


def dataset_delete(
    spark: SparkSession, folder: str, months: Sequence[str] = ("2023-12", "1999-01")
) -> DataFrame:
    """Delete the given months from the store and list the remaining datasets. Unknown months are ignored."""
    store = open_store(spark, folder)
    for month in months:
        ingest.delete_dataset(store, month)
    return inventory.dataset_totals(store.datasets(), store.games(), orphans=True).drop(
        "ingested_at"
    )


def dataset_delete_all(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate the store, and report each table's row counts before and after, plus the columns a new session sees."""
    store = open_store(spark, folder)
    before = {name: table.count() for name, table in store.tables().items()}
    store.delete_all()
    after = {
        name: spark.newSession().table(full_name)
        for name, full_name in store.table_names.items()
    }
    rows = (
        (name, before[name], table.count(), ",".join(sorted(table.columns)))
        for name, table in after.items()
    )
    return literal_table(
        spark,
        rows,
        "table_name string, rows_before bigint, rows_after bigint, column_names string",
    )


def store_catalog(
    spark: SparkSession, folder: str, month: str = "2023-12"
) -> DataFrame:
    """Run a store through its lifecycle, and summarize it from a new SQL session after each step.

    The steps are create, restore, reload, backfill, delete one month and truncate.
    """
    store = GameStore(spark, scratch_folder(spark, "store"))
    landing = open_landing(spark, folder)

    def restore_and_reopen() -> None:
        store.restore(
            read_table(spark, folder, "datasets"), read_table(spark, folder, "games")
        )
        GameStore(spark, store.root).create()

    steps = [
        store.create,
        restore_and_reopen,
        partial(ingest.reload_datasets, store, landing),
        partial(ingest.backfill, store, landing),
        partial(ingest.delete_dataset, store, month),
        store.delete_all,
    ]
    rows = []
    for stage, step in enumerate(steps, 1):
        step()
        summary = spark.newSession().sql(STORE_SUMMARY, args=store.table_names)
        rows.append((stage, *summary.first()))
    return literal_table(spark, rows, f"stage int, {summary.schema.toDDL()}")


def store_add_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Add two columns to a populated store's schema, ingest new months, and count old and new games by termination."""
    base_store = open_store(spark, folder)
    store = GameStore(
        spark, base_store.root, (*base_store.features, TERMINATION, WHITE_RATING_DIFF)
    )
    ingest.backfill(store, open_landing(spark, folder))
    datasets, games = (
        spark.table(store.table_names[name]) for name in ("datasets", "games")
    )
    totals = games.groupBy("dataset_id", "termination").agg(
        expr("count(*) AS games"),
        expr("count_if(result = 2) AS white_wins"),
        expr("sum(white_rating_diff) AS rating_diff_sum"),
    )
    joined = totals.join(
        datasets.selectExpr("id AS dataset_id", "name AS dataset"), "dataset_id", "left"
    )
    return joined.groupBy("dataset", "termination").agg(
        *(F.sum(name).alias(name) for name in totals.columns[2:])
    )


def dataset_list(spark: SparkSession, folder: str) -> DataFrame:
    """List ingested datasets with their recorded counts, ingestion times and overall total, flagging corrupted ones."""
    return inventory.list_datasets(read_table(spark, folder, "datasets"))


def dataset_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each dataset's recorded game count against its actual row count."""
    return inventory.audit_counts(
        read_table(spark, folder, "datasets"), read_table(spark, folder, "games")
    )
