"""Tests for GameStore consistency across sessions, applications and direct Parquet reads."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from plyhouse.errors import TableError
from plyhouse.features import RESULT, STANDARD_FEATURES, TERMINATION
from plyhouse.operators.sql import run_sql
from plyhouse.plans import reports
from plyhouse.sources.archive import read_table
from plyhouse.sources.filesystem import Folder, escape_glob
from plyhouse.sources.store import GameStore
from tests.support import get_physical_plan

SUBPROCESS_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from plyhouse.sources.store import GameStore

settings = {"spark.ui.enabled": "false", "spark.sql.warehouse.dir": sys.argv[2]}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
GameStore(spark, sys.argv[1], database="chess").delete(["first"])
joined = "chess.games JOIN chess.datasets ON dataset_id = datasets.id"
print(*spark.sql(f"SELECT name, sum(termination) FROM {joined} GROUP BY name").first())
"""


def games(spark, dataset_id, count):
    return spark.range(count).selectExpr(
        "id", f"{dataset_id} AS dataset_id", "2 AS result", "1 AS termination"
    )


def sizes(df):
    return dict(df.groupBy("dataset_id").count().collect())


@pytest.fixture
def store(spark, tmp_path):
    store = GameStore(spark, tmp_path / "Noor's store [é] 100%")
    store.register(["first", "second"])
    store.write_games(games(spark, 1, 30).union(games(spark, 2, 12)))
    return store


def test_delete_hides_games_from_all_readers_and_retains_files(spark, store):
    session = spark.newSession()
    table_name = store.table_names["games"]
    assert sizes(session.table(table_name)) == {1: 30, 2: 12}
    assert store.delete(["first", "First", "unknown"]) == ["first"]
    assert (
        sizes(session.table(table_name))
        == sizes(session.read.parquet(escape_glob(f"{store.root}/games")))
        == {2: 12}
    )
    retained_df = spark.read.parquet(
        escape_glob(store.obsolete_folders()[0]), recursiveFileLookup=True
    )
    assert retained_df.count() == 30


def test_delete_all_preserves_archive_schema(spark, store, small):
    store.write_games(games(spark, 9, 5))
    store.delete_all()
    for name, qualified_name in store.table_names.items():
        df = spark.newSession().table(qualified_name)
        assert df.isEmpty() and set(df.dtypes) == set(
            read_table(spark, small, name).dtypes
        )
    assert store.register(["first"])[0].id == 10


def test_write_overwrites_dataset_and_failed_write_leaves_store_unchanged(spark, store):
    store.write_games(games(spark, 1, 20))
    assert sizes(store.games()) == {1: 20, 2: 12}
    failing_df = games(spark, 3, 9).withColumn(
        "result", expr("if(id < 8, 0, raise_error('power cut'))")
    )
    with pytest.raises(Exception, match="power cut"):
        store.write_games(games(spark, 1, 5).union(failing_df))
    assert sizes(spark.newSession().table(store.table_names["games"])) == {1: 20, 2: 12}
    assert {folder.name for folder in Path(store.root).iterdir()} == {
        "database",
        "datasets",
        "games",
        "retired",
    }


def test_staged_games_are_overwritten_by_dataset_and_hidden_until_published(
    spark, store
):
    third_dataset, _ = store.register(["first", "third", "fourth"])
    with store.staging() as staging:
        store.write_games(games(spark, 3, 7).union(games(spark, 4, 8)), staging)
        store.write_games(games(spark, 3, 5), staging)
        assert (sizes(staging.read()), sizes(store.games())) == (
            {3: 5, 4: 8},
            {1: 30, 2: 12},
        )
        store.publish([third_dataset._replace(game_count=5)], staging)
    assert sizes(store.games()) == {1: 30, 2: 12, 3: 5}
    assert [dataset.game_count for dataset in store.catalog()] == [None, None, 5, None]


@pytest.fixture
def failing_swaps(store, monkeypatch):
    """After the store is populated, make every move of a staged partition into its table fail."""

    def failing_move(folder, source, target, name):
        if "/_temporary-" in folder.path:
            raise RuntimeError("power cut")
        original_move(folder, source, target, name)

    original_move = Folder.move
    monkeypatch.setattr(Folder, "move", failing_move)


def test_catalog_row_is_restored_after_failed_count_update(store, failing_swaps):
    original_catalog = store.catalog()
    with store.staging() as staging, pytest.raises(RuntimeError):
        store.publish([original_catalog[0]._replace(game_count=0)], staging)
    assert not Path(store.root, "datasets/id=1").exists()
    assert store.catalog() == original_catalog


def test_games_are_restored_after_failed_overwrite_but_not_after_delete(
    spark, store, failing_swaps
):
    store.delete(["second"])
    with pytest.raises(RuntimeError):
        store.write_games(games(spark, 1, 5))
    assert not Path(store.root, "games/dataset_id=1").exists()
    assert sizes(store.games()) == {1: 30}
    store.delete(["first"])
    assert sizes(GameStore(spark, store.root).games()) == {}


def test_table_recovery_merges_schemas_across_partitions(spark, store):
    GameStore(spark, store.root, (*STANDARD_FEATURES, TERMINATION)).write_games(
        games(spark, 1, 30)
    )
    recovered_store = GameStore(spark, store.root, database=f"{store.database}_again")
    recovered_store.create()
    assert sizes(
        spark.table(recovered_store.table_names["games"]).filter("termination = 1")
    ) == {1: 30}


def test_dataset_joins_avoid_shuffling_games_and_use_dynamic_partition_pruning(
    spark, store
):
    assert "SortMergeJoin" not in get_physical_plan(
        run_sql(store.tables(), reports.OPENINGS_IN_RANGE, reports.CLUB_BLITZ)
    )
    statement = "SELECT eco FROM {games} JOIN {datasets} ON dataset_id = datasets.id WHERE name = 'second'"
    assert "dynamicpruning" in get_physical_plan(
        spark.newSession().sql(statement.format(**store.table_names))
    )


def test_another_application_recovers_tables_with_evolved_schema(
    spark, store, tmp_path
):
    GameStore(spark, store.root, (*STANDARD_FEATURES, TERMINATION)).write_games(
        games(spark, 2, 12)
    )
    command = [
        sys.executable,
        "-c",
        SUBPROCESS_SCRIPT,
        store.root,
        str(tmp_path / "warehouse"),
    ]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.stdout.split() == ["second", "12"], process.stderr[-3000:]
    store.create()
    assert [
        row[0]
        for row in spark.sql(f"SHOW PARTITIONS {store.table_names['games']}").collect()
    ] == ["dataset_id=2"]


def test_rejects_table_conflict_type_mismatch_and_invalid_database_name(
    spark, store, tmp_path
):
    with pytest.raises(TableError, match="is not the external table"):
        GameStore(spark, tmp_path / "elsewhere", database=store.database).delete_all()
    with pytest.raises(TableError, match="result with another type"):
        GameStore(spark, store.root, [replace(RESULT, dtype="string")]).create()
    with pytest.raises(ValueError, match="plain name"):
        GameStore(spark, store.root, database="a`; DROP DATABASE `b")
    assert sizes(store.games()) == {1: 30, 2: 12}
