"""Jobs that compute player statistics from the archive's raw tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plyhouse.operators import elo, players, pools, strength
from plyhouse.runtime import scratch_folder
from plyhouse.sources.archive import read_table


def player_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's wins, draws, losses, opponent count, peak rating and most played opening."""
    return players.records(read_table(spark, folder, "game_tags"))


def player_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's rating per active day, and its change since their previous active day."""
    return players.rating_history(read_table(spark, folder, "game_tags"))


def player_strength_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate player strengths jointly from all results, without using the rating tags."""
    return strength.fit_strengths(
        players.aggregate_matchups(read_table(spark, folder, "game_tags"))
    )


def player_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Find player pools, the connected components of the matchup graph. Ratings are not comparable across pools."""
    return pools.find_pools(
        players.aggregate_matchups(read_table(spark, folder, "game_tags"))
    )


def elo_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute Elo ratings from game results, with one rating period per dataset."""
    return elo.replay_periods(
        players.aggregate_matchups(read_table(spark, folder, "game_tags"), "dataset")
    )


def distinct_players_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active players per dataset and cumulatively, using one stored sketch per dataset."""
    sketches = players.PlayerSketches(spark, scratch_folder(spark, "sketches"))
    sketches.summarise(read_table(spark, folder, "game_tags"))
    return sketches.active_players()
