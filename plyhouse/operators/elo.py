"""Elo ratings recomputed from results alone, with each dataset as one rating period."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    least,
    lit,
    sort_array,
    xxhash64,
    zeroifnull,
)

from plyhouse.functions.measures import expected_score
from plyhouse.operators.skew import HotKeys
from plyhouse.runtime import literal_table, materialize, materialize_with_metrics

START_RATING = 1500.0

_HISTORY_SCHEMA = (
    "player string, dataset string, games bigint, score double, rating double"
)


def replay_periods(
    matchups: DataFrame, k_factor: float = 20, max_rating_change: float = 700
) -> DataFrame:
    """Return each player's game count, score and closing rating for every period in which they played.

    ``matchups`` must be aggregated per ``dataset``; periods are processed in dataset name order.
    All games in a period use the ratings from its start, so each period is one distributed job that reads only its
    own games. A player's K factor is capped so that K times their games in a period is at most ``max_rating_change``.
    """
    partitioned_df, row_count, periods = materialize_with_metrics(
        matchups.withColumn("period", xxhash64("dataset")),
        count("*"),
        sort_array(collect_set("dataset")),
        partition_by=["period"],
    )
    hot_keys = HotKeys.find(partitioned_df, "player", row_count)
    player_rating, opponent_rating = (
        coalesce(name, lit(START_RATING)) for name in ("rating", "opponent_rating")
    )
    score_diff = (
        col("score") - col("games") * expected_score(player_rating - opponent_rating)
    ).alias("surplus")
    rating_change = least(lit(k_factor), max_rating_change / F.sum("games")) * F.sum(
        "surplus"
    )
    closing_rating = (F.max(player_rating) + zeroifnull(rating_change)).alias("rating")
    agg_exprs = [
        expr("sum(games) AS games"),
        expr("sum(score) AS score"),
        closing_rating,
    ]

    history = [literal_table(matchups.sparkSession, [], _HISTORY_SCHEMA)]
    ratings = history[0].select("player", "rating")
    for period in map(lit, periods):
        games = partitioned_df.filter(
            (col("dataset") == period) & (col("period") == xxhash64(period))
        )
        games = hot_keys.join(
            games, ratings.toDF("opponent", "opponent_rating"), "opponent", "left"
        )
        results = hot_keys.join(games, ratings, "player", "left").select(
            "player", "rating", "games", "score", score_diff
        )
        player_stats = materialize(
            results.unionByName(ratings, allowMissingColumns=True)
            .groupBy("player")
            .agg(*agg_exprs)
        )
        ratings = player_stats.select("player", "rating")
        history.append(
            player_stats.filter("games > 0").select(
                "player", period, "games", "score", "rating"
            )
        )
    return reduce(DataFrame.union, history)
