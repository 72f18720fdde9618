"""Player pools: the connected components of the player-opponent graph.

Ratings are only comparable within a pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from plyhouse.operators.components import connected_components
from plyhouse.operators.skew import HotKeys
from plyhouse.runtime import materialize, materialize_with_metrics


def find_pools(matchups: DataFrame) -> DataFrame:
    """Return each player's pool, labelled by its minimum player name, with the pool's player and game counts."""
    edges, edge_count = materialize_with_metrics(
        matchups.select("player", "opponent", "games"), count("*")
    )
    components = connected_components(
        edges.selectExpr("player AS node", "opponent AS neighbour"), edge_count
    )
    game_counts = edges.groupBy("player").agg(F.sum("games").alias("games"))
    members = materialize(
        game_counts.join(components.withColumnRenamed("node", "player"), "player")
    )
    pools = members.groupBy("component").agg(
        expr("min(player) AS pool"),
        expr("count(*) AS pool_players"),
        expr("sum(games) div 2 AS pool_games"),
    )
    hot_keys = HotKeys.find(members, "component", edge_count)
    return hot_keys.join(members, pools, "component").select(
        "player", "pool", "pool_players", "pool_games"
    )
