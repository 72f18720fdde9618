"""Tests for row-level deletes, name normalization and dataset repair. Names and corrupt dumps are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from plyhouse.errors import TableError
from plyhouse.features import STANDARD_FEATURES, TERMINATION
from plyhouse.operators import maintenance, skew
from plyhouse.plans.maintenance import store_repair
from plyhouse.runtime import literal_table
from plyhouse.sources.store import GameStore
from tests.support import (
    assert_same_rows,
    compress,
    get_shuffle_write_bytes,
    read_table_rows,
)

COLUMNS = "dataset_id bigint, id bigint, result smallint, opening string"
GAMES = [
    (1, 1, 2, "Réti: Wing"),
    (1, 2, 3, "Réti: Wing"),
    (1, 3, None, " réti:\t wing"),
    (1, 4, 0, None),
    (2, 1, 3, "RÉTI: WING"),
    (3, 1, 1, "Reti: Wing"),
    (3, 2, 1, ""),
    (4, 1, 3, "slav"),
    (4, 2, 0, "Slav"),
]


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with four datasets, the last of which has no recorded game count."""
    store = GameStore(spark, tmp_path / "store")
    store.register("abcd")
    store.write_games(literal_table(spark, GAMES, COLUMNS))
    store.record_counts({1: 4, 2: 1, 3: 2})
    return store


def read_stored_games(store):
    """Read the games directly from the store's Parquet files."""
    return store.spark.read.parquet(f"{store.root}/games").select(
        "dataset_id", "id", "result", "opening"
    )


def files(store, dataset_id="*"):
    return set(Path(store.root, "games").glob(f"dataset_id={dataset_id}/*.parquet"))


def test_delete_rewrites_only_affected_partitions_and_updates_counts(store):
    untouched_files = files(store, 3)
    assert maintenance.delete_games(store, "result > 2") == {1: 1, 2: 1, 4: 1}
    assert_same_rows(read_stored_games(store), [game for game in GAMES if game[2] != 3])
    assert [row.game_count for row in store.catalog()] == [3, 0, 2, None]
    assert files(store, 3) == untouched_files and store.stored_ids() == [1, 3, 4]
    after = files(store)
    assert (
        maintenance.delete_games(store, col("result") > 2) == {}
        and files(store) == after
    )


def test_delete_avoids_shuffling_games_and_preserves_unknown_columns(spark, store):
    other = GameStore(
        spark, store.root, (*STANDARD_FEATURES, TERMINATION), f"{store.database}_other"
    )
    other.write_games(
        spark.range(50_000).selectExpr(
            "id", "1 AS dataset_id", "id % 3 AS result", "2 AS termination"
        )
    )
    store.create()
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert maintenance.delete_games(store, "dataset_id = 1 AND id < 20000") == {
        1: 20_000
    }
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 5_000
    other.create()
    assert other.games().filter("termination = 2").count() == 30_000


def test_failed_or_cross_partition_rewrite_leaves_games_unchanged(store):
    with pytest.raises(Exception, match="power cut"):
        store.rewrite_games(
            [1, 2], lambda df: df.filter("if(id < 4, true, raise_error('power cut'))")
        )
    with pytest.raises(TableError, match="dataset_id=3"):
        store.rewrite_games([1], lambda df: df.withColumn("dataset_id", lit(3)))
    assert_same_rows(read_stored_games(store), GAMES)


@pytest.mark.parametrize("hot_key_rows", [skew.HOT_KEY_ROWS, 1])
def test_normalization_uses_most_frequent_spelling_and_is_accent_sensitive(
    store, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    untouched_files = files(store, 3)
    canonical = {
        " réti:\t wing": "Réti: Wing",
        "RÉTI: WING": "Réti: Wing",
        "slav": "Slav",
    }
    assert_same_rows(
        maintenance.normalize_opening_names(store),
        [(old, 1, new) for old, new in canonical.items()],
    )
    assert_same_rows(
        read_stored_games(store),
        [(*game[:3], canonical.get(game[3], game[3])) for game in GAMES],
    )
    after = files(store)
    assert (
        maintenance.normalize_opening_names(store).isEmpty()
        and files(store) == after
        and after > untouched_files
    )


def test_repair_reconciles_all_game_counts(spark, archive):
    counts = Counter(game["dataset_id"] for game in read_table_rows(archive, "games"))
    datasets = {row["id"]: row for row in read_table_rows(archive, "datasets")}
    valid_ids = {
        id_
        for id_, row in datasets.items()
        if row["ingested_at"] and row["game_count"] == counts[id_]
    }
    rows = store_repair(spark, archive).collect()
    assert sorted(row.dataset_id for row in rows) == sorted(
        {*counts, *datasets} - valid_ids
    )
    for row in rows:
        assert (
            row.games_before == counts[row.dataset_id]
            and row.games_after == row.game_count
        )
        assert (row.state_after is None) == (row.remedy == "deleted")
        assert (
            row.remedy in ("reloaded", "deleted") or row.games_after == row.games_before
        )
