"""Compute each game's board position after its opening.

Spark extracts the plies and formats the result. Only the move replay, which built-in functions cannot
express, runs in Python, as a vectorised Arrow UDF.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    split,
)

from plyhouse.features import RESULT, TIME_CONTROL
from plyhouse.functions import codecs, measures
from plyhouse.functions.moves import opening_line
from plyhouse.operators.move_rules import PIECE_LETTERS, play
from plyhouse.operators.parsing import (
    parse_games,
    select_with_pushdown_barrier,
    with_plies,
)

OPENING_PLIES = 20

# Square symbols, ordered from the black king to the white king; 1 is an empty square, as in FEN.
SQUARE_LETTERS = PIECE_LETTERS.lower()[::-1] + "1" + PIECE_LETTERS

# Standard piece values, in pawns.
PIECE_VALUES = {"P": 1, "N": 3, "B": 3, "R": 5, "Q": 9}


def squares_after(plies: Column, depth: int = OPENING_PLIES) -> Column:
    """Return the 64 ``SQUARE_LETTERS`` from a8 to h1 after ``depth`` plies, or null if a ply is missing or illegal."""

    def replay(lines: pa.Array) -> pa.Array:
        is_valid = lines.value_lengths().to_numpy(zero_copy_only=False) == depth
        encoded = lines.filter(is_valid).flatten().dictionary_encode()
        is_legal, boards = play(
            encoded.dictionary.to_pylist(),
            encoded.indices.to_numpy().reshape(-1, depth),
        )
        letters = np.frombuffer(SQUARE_LETTERS.encode(), np.uint8)[
            boards + len(PIECE_LETTERS)
        ]
        squares = np.zeros(len(lines), "S64")
        squares[is_valid] = np.frombuffer(
            letters.reshape(-1, 8, 8)[:, ::-1].tobytes(), "S64"
        )
        is_valid[is_valid] = is_legal
        return pa.array(squares, pa.binary(), mask=~is_valid).cast(pa.string())

    return arrow_udf(replay, "string")(F.slice(plies, 1, depth))


def piece_placement(squares: Column) -> Column:
    """Convert the output of ``squares_after`` to the FEN piece placement field."""
    placement = regexp_replace(squares, r"(.{8})(?=.)", "$1/")
    for run_length in range(8, 1, -1):
        placement = replace(placement, lit("1" * run_length), lit(str(run_length)))
    return placement


def material(squares: Column, white: bool) -> Column:
    """Sum one side's ``PIECE_VALUES`` in the output of ``squares_after``."""
    values = {
        letter if white else letter.lower(): value
        for letter, value in PIECE_VALUES.items()
    }
    return sum(
        (64 - octet_length(replace(squares, lit(letter)))) * value
        for letter, value in values.items()
    )


def positions_after_opening(pgn_df: DataFrame, depth: int = OPENING_PLIES) -> DataFrame:
    """Return each game's legality flag, board and material per side after ``depth`` plies, skipping shorter games."""
    games = with_plies(pgn_df.select("record_id", "pgn")).filter(size("plies") >= depth)
    squares = col("squares")
    return select_with_pushdown_barrier(
        games, "record_id", squares_after(col("plies"), depth).alias("squares")
    ).select(
        "record_id",
        squares.isNotNull().alias("legal"),
        piece_placement(squares).alias("board"),
        material(squares, white=True).alias("white_material"),
        material(squares, white=False).alias("black_material"),
    )


def find_transpositions(pgn_df: DataFrame, depth: int = 4) -> DataFrame:
    """Find boards reached by several move orders after ``depth`` plies, with total results and the most common order.

    Games are aggregated by move order first, so each order is replayed only once. Illegal move orders are excluded.
    """
    games = with_plies(parse_games(pgn_df, [RESULT], keep=["pgn"])).filter(
        size("plies") >= depth
    )
    lines = games.groupBy(opening_line(col("plies"), depth).alias("line")).agg(
        *measures.result_counts()
    )
    positions = select_with_pushdown_barrier(
        lines, *lines.columns, squares_after(split("line", " "), depth).alias("squares")
    )
    main_line = measures.most_frequent(col("line"), col("total_games")).alias(
        "main_line"
    )
    agg_exprs = [
        expr("count(*) AS move_orders"),
        main_line,
        *measures.summed_result_counts(),
    ]
    transpositions = (
        positions.filter("squares IS NOT NULL")
        .groupBy("squares")
        .agg(*agg_exprs)
        .filter("move_orders > 1")
    )
    return transpositions.select(
        piece_placement(col("squares")).alias("board"), *transpositions.columns[1:]
    )


def results_by_material(pgn_df: DataFrame, depth: int = OPENING_PLIES) -> DataFrame:
    """Aggregate results by speed and White's material advantage after ``depth`` legal plies."""
    games = with_plies(
        parse_games(pgn_df, [RESULT, TIME_CONTROL], keep=["pgn"])
    ).filter(size("plies") >= depth)
    speed = codecs.speed(col("time_control")).alias("speed")
    positions = select_with_pushdown_barrier(
        games, "result", speed, squares_after(col("plies"), depth).alias("squares")
    )
    material_lead = material(col("squares"), white=True) - material(
        col("squares"), white=False
    )
    groups = positions.filter("squares IS NOT NULL").groupBy(
        "speed", material_lead.alias("material_lead")
    )
    return groups.agg(*measures.result_counts()).select("*", measures.white_win_rate())
