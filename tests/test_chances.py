"""Tests for in-game outcome probabilities. The games built in this module are synthetic."""

from collections import Counter

import numpy as np
import pytest

from plyhouse.plans.training import in_game_chances
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_pgn,
    get_physical_plan,
    read_table_rows,
    write_archive,
)
from tests.test_moves import score


def examples(folder):
    for row in read_table_rows(folder, "pgn_games"):
        result, *ratings = brute_force.stored_values(row["pgn"])[:3]
        split = "train" if row["dataset"] < "standard_rated_2020-07" else "test"
        for ply, (_, annotation) in enumerate(
            brute_force.parse_annotated_plies(row["pgn"]), 1
        ):
            if None not in (result, *ratings) and score(annotation) != (None, None):
                yield row["record_id"], ply, split, result


def assert_probabilities(rows):
    assert all(min(row[4:]) >= 0 and sum(row[4:]) == pytest.approx(1) for row in rows)


def write_evaluated_games(folder, *games):
    """Write an archive with one game per ``(year, result)`` pair, each with two evaluated plies."""
    folder.mkdir()
    moves, ratings = "1. e4 { [%eval 0.3] } e5 { [%eval #-2] } ", dict(
        WhiteElo=32000, BlackElo=-32000
    )
    rows = [
        dict(
            record_id=i,
            dataset=f"standard_rated_{year}-01",
            pgn=make_pgn(moves + result, **ratings),
        )
        for i, (year, result) in enumerate(games)
    ]
    return write_archive(folder, pgn_games=rows)


def test_every_evaluated_ply_gets_probabilities(spark, archive):
    rows = in_game_chances(spark, archive).collect()
    assert_same_rows((row[:4] for row in rows), examples(archive))
    assert_probabilities(rows)


def test_held_out_log_loss_beats_class_prior_baseline(spark, large):
    test_rows = (
        (scored_df := in_game_chances(spark, large)).filter("split = 'test'").collect()
    )
    priors = np.array(list(Counter(row.result for row in test_rows).values())) / len(
        test_rows
    )
    log_loss = -np.log([row[4 + row.result] for row in test_rows]).mean()
    entropy = -priors @ np.log(priors)
    assert log_loss < entropy - 0.12
    assert "Exchange" not in get_physical_plan(scored_df)


def test_held_out_results_do_not_leak_into_training(spark, tmp_path):
    train_games = [(2019, "1-0"), (2019, "1-0"), (2019, "0-1")]
    folders = (
        write_evaluated_games(tmp_path / result, *train_games, *[(2021, result)] * 5)
        for result in ("1-0", "0-1")
    )
    first_df, second_df = (
        in_game_chances(spark, folder).drop("result") for folder in folders
    )
    assert_same_rows(first_df, second_df.collect())


def test_handles_single_class_and_empty_training_sets(spark, tmp_path):
    rows = in_game_chances(
        spark, write_evaluated_games(tmp_path / "one", (2019, "0-1"), (2021, "1-0"))
    ).collect()
    assert_probabilities(rows)
    assert [row.p_black for row in rows] == [1] * 4
    assert in_game_chances(
        spark, write_evaluated_games(tmp_path / "none", (2021, "1-0"))
    ).isEmpty()
