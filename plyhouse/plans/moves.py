"""Jobs that analyze the moves in the archive's PGN records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plyhouse.operators import boards, moves
from plyhouse.sources.archive import read_table


def move_features(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each game's length, captures, checks, promotions, castling and checkmate."""
    return moves.extract_move_features(read_table(spark, folder, "pgn_games"))


def engine_evals(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ply that has an engine evaluation."""
    return moves.extract_evaluations(read_table(spark, folder, "pgn_games"))


def blunder_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute evaluation loss per move and blunder rate by speed and rating band."""
    return moves.blunders(read_table(spark, folder, "pgn_games"))


def clock_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate thinking time and time trouble by speed and move number."""
    return moves.thinking_times(read_table(spark, folder, "pgn_games"))


def opening_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate game counts and results for each opening move sequence."""
    return moves.opening_explorer(read_table(spark, folder, "pgn_games"))


def frequent_lines_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent four-ply sequences, regardless of opening name."""
    return moves.frequent_lines(read_table(spark, folder, "pgn_games"))


def board_after_opening(spark: SparkSession, folder: str) -> DataFrame:
    """Return the board position and each side's material after ten moves."""
    return boards.positions_after_opening(read_table(spark, folder, "pgn_games"))


def opening_transpositions(spark: SparkSession, folder: str) -> DataFrame:
    """Find positions reached by different move orders after two moves. The opening tree reports these separately."""
    return boards.find_transpositions(read_table(spark, folder, "pgn_games"))


def material_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate game results by speed and White's material advantage after ten moves."""
    return boards.results_by_material(read_table(spark, folder, "pgn_games"))
