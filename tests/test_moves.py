"""Tests comparing move analyses with a character-by-character reference parser."""

import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import transform

from plyhouse.features import RESULT
from plyhouse.functions.moves import evaluation, notation
from plyhouse.operators import boards, moves
from plyhouse.operators.move_rules import play
from plyhouse.operators.parsing import parse_games, with_plies
from plyhouse.plans import moves as jobs
from plyhouse.runtime import literal_table
from tests import brute_force, chess_rules
from tests.support import assert_same_rows, make_pgn, read_table_rows


def read_pgn_texts(folder):
    return {
        row["record_id"]: row["pgn"] for row in read_table_rows(folder, "pgn_games")
    }


def score(comment):
    match = re.search(
        r"\[%eval (?:#([+-]?[0-9]+)|([+-]?[0-9]+(?:\.[0-9]+)?))\]", comment
    )
    if not match:
        return None, None
    return (
        (None, int(match[1]))
        if match[1]
        else (int((100 * Decimal(match[2])).quantize(1, ROUND_HALF_UP)), None)
    )


def parse_clock_seconds(comment):
    match = re.search(r"\[%clk ([0-9]+):([0-9]{2}):([0-9]{2})\]", comment)
    return match and int(match[1]) * 3600 + int(match[2]) * 60 + int(match[3])


def test_move_features(spark, archive):
    expected = []
    for record_id, text in read_pgn_texts(archive).items():
        plies = brute_force.plies(text)
        counts = (
            sum(bool(re.search(pattern, ply)) for ply in plies)
            for pattern in ("x", "[+#]$", "=")
        )
        castled = (
            any(ply.startswith("O-O") for ply in plies[side::2]) for side in (0, 1)
        )
        expected.append(
            (
                record_id,
                len(plies),
                *counts,
                *castled,
                bool(plies) and plies[-1].endswith("#"),
            )
        )
    assert_same_rows(jobs.move_features(spark, archive), expected)


def test_evaluations(spark, archive):
    expected = [
        (record_id, ply_number, ply, *score(comment))
        for record_id, text in read_pgn_texts(archive).items()
        for ply_number, (ply, comment) in enumerate(
            brute_force.parse_annotated_plies(text), 1
        )
        if score(comment) != (None, None)
    ]
    assert_same_rows(jobs.engine_evals(spark, archive), expected)


def test_blunders(spark, archive):
    losses = []
    for text in read_pgn_texts(archive).values():
        _, white_elo, black_elo, _, _, time_control = brute_force.stored_values(text)
        scores = [
            score(comment)[0] for _, comment in brute_force.parse_annotated_plies(text)
        ]
        for index, (before, after) in enumerate(zip(scores, scores[1:]), 1):
            elo, sign = (black_elo, -1) if index % 2 else (white_elo, 1)
            if None not in (before, after, elo):
                losses.append(
                    (
                        (brute_force.classify_speed(time_control), elo // 200 * 200),
                        max(sign * (before - after), 0),
                    )
                )
    groups = brute_force.group_by_key(losses).items()
    expected = [
        (*key, len(values), fmean(values), sum(loss >= 300 for loss in values))
        for key, values in groups
    ]
    assert_same_rows(jobs.blunder_rates(spark, archive), expected)


def test_clock_usage(spark, archive):
    move_times = []
    for text in read_pgn_texts(archive).values():
        if (time_control := brute_force.stored_values(text)[-1]) is None:
            continue
        increment = int(
            [*brute_force.split_game(text)[0]["TimeControl"].split("+"), 0][1]
        )
        clocks = [
            parse_clock_seconds(comment)
            for _, comment in brute_force.parse_annotated_plies(text)
        ]
        for ply_number, (before, after) in enumerate(zip(clocks, clocks[2:]), 3):
            if None not in (before, after):
                key = (brute_force.classify_speed(time_control), (ply_number + 1) // 2)
                move_times.append(
                    (key, (max(before - after + increment, 0), after < 10))
                )
    expected = []
    for key, values in brute_force.group_by_key(move_times).items():
        durations, low_time_flags = zip(*values)
        expected.append(
            (
                *key,
                len(durations),
                fmean(durations),
                max(durations),
                sum(low_time_flags),
            )
        )
    assert_same_rows(jobs.clock_usage(spark, archive), expected)


def test_opening_tree(spark, archive):
    games = [
        (brute_force.plies(text)[:10], brute_force.stored_values(text)[0])
        for text in read_pgn_texts(archive).values()
    ]
    results = brute_force.group_by_key(
        (tuple(ply.rstrip("+#") for ply in plies[:depth]), result)
        for plies, result in games
        for depth in range(len(plies) + 1)
        if plies
    )
    expected = [
        (
            " ".join(line),
            len(line),
            len(group),
            *map(group.count, (2, 1, 0)),
            len(group) / len(results[line[:-1]]),
        )
        for line, group in results.items()
        if line and len(group) >= 2
    ]
    assert_same_rows(jobs.opening_tree(spark, archive), expected)


def assert_frequent(rows, exact_counts):
    total = exact_counts.total()
    assert {line for line, count in exact_counts.items() if count >= 0.005 * total} <= {
        row.line for row in rows
    }
    for row in rows:
        assert row.total == total
        assert exact_counts[row.line] >= 0.004 * total
        assert abs(row.games - exact_counts[row.line]) <= 0.001 * total


def test_frequent_lines(spark, archive):
    games = map(brute_force.plies, read_pgn_texts(archive).values())
    counts = Counter(
        " ".join(ply.rstrip("+#") for ply in plies[:4])
        for plies in games
        if len(plies) >= 4
    )
    assert_frequent(jobs.frequent_lines_approx(spark, archive).collect(), counts)


def test_frequent_lines_finds_heavy_hitters_in_long_tail_data(spark):
    rng = random.Random(1)
    squares = [file + rank for file in "abcdefgh" for rank in "12345678"]
    lines = [" ".join(rng.choices(squares, k=4)) for _ in range(57_000)]
    lines += [
        line for rank, line in enumerate(lines[:12]) for _ in range(200 + 12 * rank)
    ]
    rng.shuffle(lines)
    pgn_df = literal_table(spark, zip(lines), "pgn string").coalesce(2)
    assert_frequent(moves.frequent_lines(pgn_df).collect(), Counter(lines))


def test_parsing_matches_reference_parser_on_fuzzed_pgn(spark):
    # Generate synthetic records by concatenating random PGN tokens.
    tokens = [*'(){}[]"\n\r\t   .!?+#x*', "e4", "Nbd7", "O-O", "-O", "=Q", "12.", "1-0"]
    tokens += ["[%eval 1]", '\n[Result "', '"]\n']
    rng = random.Random(6)
    texts = ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(20_000)]
    games_df = parse_games(
        literal_table(spark, enumerate(texts), "id int, pgn string"),
        [RESULT],
        keep=["id", "pgn"],
    )
    actual_df = with_plies(games_df, notes=True).select(
        "id",
        "result",
        transform("plies", notation),
        transform("plies", lambda ply: evaluation(ply) != ""),
    )
    expected = []
    for record_id, text in enumerate(texts):
        has_eval = [
            score(comment) != (None, None)
            for _, comment in brute_force.parse_annotated_plies(text)
        ]
        expected.append(
            (
                record_id,
                brute_force.stored_values(text)[0],
                brute_force.plies(text),
                has_eval,
            )
        )
    assert_same_rows(actual_df, expected)


def test_parses_very_long_pgn_without_truncation(spark):
    header = {f"Tag{i}": i for i in range(20_000)}
    text = make_pgn(
        "1. e4 {"
        + "word " * 200_000
        + "} "
        + "(" * 3000
        + ")" * 3000
        + " Nf6 Nf3" * 20_000
        + "#",
        **header,
    )
    (row,) = moves.extract_move_features(
        literal_table(spark, [(1, text)], "record_id bigint, pgn string")
    ).collect()
    assert (row.plies, row.mate) == (40_001, True)


def test_positions_after_opening(spark, archive):
    games = {
        record_id: brute_force.plies(text)
        for record_id, text in read_pgn_texts(archive).items()
    }
    expected = [
        (record_id, *chess_rules.replay_plies(plies[:20]))
        for record_id, plies in games.items()
        if len(plies) >= 20
    ]
    assert_same_rows(jobs.board_after_opening(spark, archive), expected)


def count_results(results):
    return len(results), *map(results.count, (2, 0, 1))


def test_transpositions(spark, archive):
    positions = []
    for text in read_pgn_texts(archive).values():
        plies = [ply.rstrip("+#") for ply in brute_force.plies(text)[:4]]
        if len(plies) == 4 and (board := chess_rules.replay_plies(plies)[1]):
            positions.append(
                (board, (" ".join(plies), brute_force.stored_values(text)[0]))
            )
    expected = []
    for board, games in brute_force.group_by_key(positions).items():
        lines, results = zip(*games)
        if len(set(lines)) > 1:
            expected.append(
                (
                    board,
                    len(set(lines)),
                    max(sorted(lines), key=lines.count),
                    *count_results(results),
                )
            )
    assert bool(expected) == bool(positions)
    assert_same_rows(jobs.opening_transpositions(spark, archive), expected)


def test_results_by_material(spark, archive):
    games = []
    for text in read_pgn_texts(archive).values():
        plies, (result, *_, time_control) = brute_force.plies(text)[
            :20
        ], brute_force.stored_values(text)
        legal, _, white_material, black_material = chess_rules.replay_plies(plies)
        if legal and len(plies) == 20:
            games.append(
                (
                    (
                        brute_force.classify_speed(time_control),
                        white_material - black_material,
                    ),
                    result,
                )
            )
    expected = [
        (*key, *count_results(results))
        for key, results in brute_force.group_by_key(games).items()
    ]
    assert_same_rows(
        jobs.material_outcomes(spark, archive).drop("white_win_rate"), expected
    )


@pytest.mark.parametrize(
    ("line", "legal"),
    [
        pytest.param("e4 a6 e5 d5 exd6", True, id="en passant"),
        pytest.param("e4 d5 e5 a6 exd6", False, id="en passant too late"),
        pytest.param(
            "e4 e6 e5 Qh4 Ke2 a6 Kf3 Qh5 Kf4 a5 Kf5", False, id="king into check"
        ),
        pytest.param(
            "e4 e5 d4 exd4 e5 Qe7 a3 f5 exf6", False, id="en passant by a pinned pawn"
        ),
        pytest.param("e4 d5 ed5", True, id="capture without its mark"),
        pytest.param("e4 d5 d5", False, id="pawn capture without its file"),
        pytest.param("Nf3 a6 f4", False, id="double step over a piece"),
        pytest.param("Nf3 a6 d3 a5 Nd2", False, id="ambiguous knight"),
        pytest.param("e4 e6 d4 a6 Nc3 Bb4 Ne2", True, id="the other knight is pinned"),
        pytest.param(
            "a4 b5 axb5 a6 bxa6 Bb7 axb7 Nc6 bxa8=N", True, id="underpromotion"
        ),
        pytest.param(
            "a4 b5 axb5 a6 bxa6 Bb7 axb7 Nc6 bxa8", False, id="promotion left out"
        ),
        pytest.param("e4=Q", False, id="early promotion"),
        pytest.param("Nf3=Q", False, id="promotion of a piece"),
        pytest.param("Nf3=N", False, id="promotion of a piece to itself"),
        pytest.param("e4 e5 Nf3 Nf6 Bc4 Bc5 O-O O-O", True, id="short castling"),
        pytest.param(
            "e4 e5 Nf3 Nf6 Bc4 Bc5 Rg1 a6 Rh1 a5 O-O", False, id="the rook has moved"
        ),
        pytest.param(
            "e4 b6 Nf3 Ba6 g3 h6 Bg2 h5 O-O", False, id="castling through check"
        ),
        pytest.param(
            "e4 e6 Nf3 a6 d4 a5 Bd3 Bb4 O-O", False, id="castling out of check"
        ),
        pytest.param(
            "d4 a6 Bf4 a5 Qd2 a4 O-O-O", False, id="a knight in the rook's way"
        ),
    ],
)
def test_special_rules(line, legal):
    plies = line.split()
    assert (
        play(plies, np.arange(len(plies))[None])[0][0]
        == legal
        == chess_rules.replay_plies(plies)[0]
    )


def make_random_game(rng, length):
    """Generate mostly legal plies in varied notation, weighted towards pawn moves and castling."""
    position, plies = chess_rules.Position(), []
    while len(plies) < length:
        candidates = position.moves()
        if rng.random() > 0.05:
            candidates = list(filter(position.is_legal, candidates)) or candidates
        weights = [
            (
                30
                if position.castles(move)
                else 3 if position.board[move.origin] in "Pp" else 1
            )
            for move in candidates
        ]
        (move,) = rng.choices(candidates, weights)
        notations = position.spellings(move)
        plies.append(rng.choice(notations) if rng.random() < 0.5 else notations[-1])
        position = position.after(move) if position.is_legal(move) else position
    return plies


def test_long_random_game_positions_match_reference_move_generator(spark):
    rng = random.Random(3)
    games = [make_random_game(rng, 75) for _ in range(60)]
    pgn_df = literal_table(
        spark, enumerate(map(" ".join, games)), "record_id bigint, pgn string"
    )
    expected = [
        (record_id, *chess_rules.replay_plies(plies))
        for record_id, plies in enumerate(games)
    ]
    assert 10 < sum(row[1] for row in expected) < 55
    assert_same_rows(boards.positions_after_opening(pgn_df, depth=75), expected)
