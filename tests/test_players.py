"""Tests comparing the iterative player jobs with small in-memory reference implementations."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from plyhouse.operators import elo, players, pools, skew, strength
from plyhouse.operators.skew import HotKeys
from plyhouse.plans import players as jobs
from plyhouse.plans.players_sql import PAIRINGS
from plyhouse.runtime import literal_table, shared_folder
from plyhouse.sources.archive import read_table
from tests import brute_force
from tests.awkward import DST_GAP_TIMESTAMP
from tests.support import assert_same_rows, query_duckdb, read_table_rows, write_archive


def read_pairings(archive_dir):
    return query_duckdb(
        archive_dir,
        f"SELECT white_tag, black_tag, result / 2, dataset FROM ({PAIRINGS})",
    ).fetchall()


def expected_pools(games):
    members = {}
    for white, black, *_ in games:
        merged = members.get(white, {white}) | members.get(black, {black})
        members.update(dict.fromkeys(merged, merged))
    pool_ids = {player: min(pool) for player, pool in members.items()}
    game_counts = Counter(pool_ids[game[0]] for game in games)
    return [
        (player, pool_ids[player], len(pool), game_counts[pool_ids[player]])
        for player, pool in members.items()
    ]


def expected_ratings(games):
    ratings, rows = defaultdict(lambda: 1500.0), []
    for period, pairings in sorted(
        brute_force.group_by_key((game[3], game[:3]) for game in games).items()
    ):
        sides = [
            side
            for white, black, score in pairings
            for side in ((white, black, score), (black, white, 1 - score))
        ]
        outcomes = [
            (
                player,
                (score, 1 / (1 + 10 ** ((ratings[opponent] - ratings[player]) / 400))),
            )
            for player, opponent, score in sides
        ]
        for player, results in brute_force.group_by_key(outcomes).items():
            score, expected_score = map(sum, zip(*results))
            ratings[player] += min(20, 700 / len(results)) * (score - expected_score)
            rows.append((player, period, len(results), score, ratings[player]))
    return rows


def expected_strengths(games):
    """Fit reference player strengths using Newton's method with the full Hessian."""
    game_counts = Counter(name for game in games for name in game[:2])
    player_index = {name: i for i, name in enumerate(game_counts)}
    design, scores, theta = (
        np.zeros((len(games), len(game_counts))),
        np.array([game[2] for game in games]),
        np.zeros(len(game_counts)),
    )
    for row, (white, black, *_) in zip(design, games):
        row[[player_index[white], player_index[black]]] = 1, -1
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ theta))
        theta -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + np.eye(len(theta)),
            design.T @ (p - scores) + theta,
        )
    return [
        (name, game_counts[name], 1500 + float(theta[i]) * 400 / math.log(10))
        for name, i in player_index.items()
    ]


def test_pools(spark, archive):
    assert_same_rows(
        jobs.player_pools(spark, archive), expected_pools(read_pairings(archive))
    )


def test_elo_replay(spark, archive):
    assert_same_rows(
        jobs.elo_replay(spark, archive), expected_ratings(read_pairings(archive))
    )


def test_strengths(spark, archive):
    assert_same_rows(
        jobs.player_strength_fit(spark, archive),
        expected_strengths(read_pairings(archive)),
        tolerance=1e-6,
    )


def write_games_archive(archive_dir, games):
    tags = [
        dict(
            record_id=i,
            received_at=DST_GAP_TIMESTAMP,
            dataset=f"m{i % 3}",
            site_tag=str(i),
            white_tag=white,
            black_tag=black,
            result_tag=result,
        )
        for i, (white, black, result) in enumerate(games)
    ]
    return write_archive(archive_dir, game_tags=tags)


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast joins disabled, simulating a player table too large to fit in memory."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_salted_joins_handle_skew_from_unbeaten_bot(shuffling, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    choice = random.Random(2).choice
    humans = [f"p{i}" for i in range(60)]
    games = (
        [("bot", choice(humans), "1-0") for _ in range(400)]
        + [("a", "b", "1-0")] * 90
        + [("a", "b", "0-1")] * 10
    )
    archive_dir = write_games_archive(
        tmp_path,
        games
        + [
            (choice(humans), choice(humans), choice(["1-0", "1/2-1/2"]))
            for _ in range(300)
        ],
    )
    tags_df = read_table(shuffling, archive_dir, "game_tags")
    pairings = read_pairings(archive_dir)
    assert_same_rows(
        pools.find_pools(players.aggregate_matchups(tags_df)), expected_pools(pairings)
    )
    assert_same_rows(
        elo.replay_periods(players.aggregate_matchups(tags_df, "dataset")),
        expected_ratings(pairings),
    )
    assert_same_rows(
        strength.fit_strengths(players.aggregate_matchups(tags_df)),
        expected_strengths(pairings),
        tolerance=1e-6,
    )


def test_strength_fit_retains_at_most_two_temporary_tables(
    spark, tmp_path, monkeypatch
):
    scratch_dir = Path(shared_folder(spark), "plyhouse")
    table_counts = []
    original_write = strength.temporary_table

    def count_and_write(df):
        table_counts.append(len(list(scratch_dir.glob("_temporary-*"))))
        return original_write(df)

    monkeypatch.setattr(strength, "temporary_table", count_and_write)
    jobs.player_strength_fit(
        spark,
        write_games_archive(
            tmp_path, [("a", "b", "1-0")] * 3 + [("b", "c", "1/2-1/2")]
        ),
    )
    assert len(table_counts) > 3 and max(table_counts) == 1
    assert not list(scratch_dir.glob("_temporary-*"))


def test_strength_fit_iterations_do_not_shuffle_matchups(shuffling, monkeypatch):
    def count_shuffled_rows(node):
        if node.nodeName().endswith("QueryStage"):
            return count_shuffled_rows(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return rows_written + sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    def measure_and_write(df):
        df.collect()
        shuffled_row_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan().executedPlan())
        )
        return original_write(df)

    shuffled_row_counts = []
    original_write = strength.temporary_table
    n_players = 400
    monkeypatch.setattr(strength, "temporary_table", measure_and_write)
    matchups_df = shuffling.range(n_players**2).selectExpr(
        f"id div {n_players} AS player", f"id % {n_players} AS opponent"
    )
    draws_df = matchups_df.filter("player <> opponent").selectExpr(
        "*", "2L AS games", "1D AS score"
    )
    assert_same_rows(
        strength.fit_strengths(draws_df),
        [(i, 2 * (n_players - 1), 1500.0) for i in range(n_players)],
    )
    assert 0 < max(shuffled_row_counts) < n_players * (n_players - 1) / 2 / 4


def test_long_player_chain_forms_single_pool(spark, tmp_path):
    archive_dir = write_games_archive(
        tmp_path, [(f"p{i:04d}", f"p{i + 1:04d}", "0-1") for i in range(1500)]
    )
    pools_df = pools.find_pools(
        players.aggregate_matchups(read_table(spark, archive_dir, "game_tags"))
    )
    assert pools_df.groupBy("pool", "pool_players", "pool_games").count().collect() == [
        ("p0000", 1501, 1500, 1501)
    ]


def test_salted_join_spreads_hot_key_across_partitions(shuffling, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    shuffling.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = shuffling.range(6000).selectExpr("id", "if(id < 4000, 0, id) AS key")
    hot_keys = HotKeys.find(skewed_df, "key", 6000)
    joined_df = hot_keys.join(
        skewed_df,
        literal_table(
            shuffling, [(0, "hot"), (5000, "cold")], "key bigint, label string"
        ),
        "key",
        "left",
    )
    label_partitions = joined_df.select("label", spark_partition_id()).collect()
    assert Counter(label for label, _ in label_partitions) == {
        "hot": 4000,
        "cold": 1,
        None: 1999,
    }
    assert (
        max(Counter(partition_id for _, partition_id in label_partitions).values())
        < 1500
    )


def test_salt_count_scales_with_most_frequent_key(spark):
    counts_df = literal_table(
        spark, [("a", 10**10), ("b", 10**7), ("c", 5)], "key string, rows bigint"
    )
    assert HotKeys.among(counts_df, "key", "rows") == HotKeys(("a", "b"), 10_001)


def test_active_players_are_estimated_within_five_percent(spark, archive):
    rows = read_table_rows(archive, "game_tags")
    pairings_by_dataset = brute_force.group_by_key(
        (row["dataset"], {row["white_tag"], row["black_tag"]}) for row in rows
    )
    estimates = sorted(jobs.distinct_players_approx(spark, archive).collect())
    players_to_date = set()
    assert [row[:2] for row in estimates] == [
        (name, len(pairings_by_dataset[name])) for name in sorted(pairings_by_dataset)
    ]
    for row in estimates:
        names = set().union(*pairings_by_dataset[row.dataset]) - {
            None,
            "",
            "?",
            "Anonymous",
        }
        players_to_date |= names
        assert (row.players, row.players_to_date) == pytest.approx(
            (len(names), len(players_to_date)), rel=0.05, abs=2
        )


def test_sketches_are_upserted_by_dataset(spark, tmp_path):
    for batch in (
        [("a", "x", "y")],
        [("b", "q", "r"), ("c", None, "?")],
        [("b", "x", "z")],
    ):
        tags_df = literal_table(
            spark, batch, "dataset string, white_tag string, black_tag string"
        )
        players.PlayerSketches(spark, tmp_path).summarise(tags_df)
    assert_same_rows(
        players.PlayerSketches(spark, tmp_path).active_players(),
        [("a", 1, 2, 2), ("b", 1, 2, 3), ("c", 1, 0, 3)],
    )
