"""Player statistics and activity computed from raw tags.

The data is skewed: one account, such as a bot, can appear in a large share of all games. Everything here
therefore uses map-side partial aggregation, so a player's games are never shuffled to a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from plyhouse.features import BLACK_ELO, OPENING, RESULT, WHITE_ELO
from plyhouse.functions.headers import is_known
from plyhouse.functions.measures import most_frequent
from plyhouse.operators.deliveries import (
    DELIVERY_ORDER,
    has_site,
    keep_latest,
    played_at,
)
from plyhouse.operators.parsing import encoded
from plyhouse.sources.tables import Database, DatasetTable

ANONYMOUS = "Anonymous"


def is_player(name: Column) -> Column:
    """Return whether a White or Black tag identifies a known, non-anonymous player."""
    return is_known(name) & (name != ANONYMOUS)


def pairings(tags: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``white, black, result`` for finished games between different players, deduplicated by latest delivery.

    ``extra_cols`` are additional output columns computed from the raw tags.
    """
    player_cols = [col("white_tag").alias("white"), col("black_tag").alias("black")]
    deliveries = tags.filter(has_site()).select(
        "site_tag", *DELIVERY_ORDER, *player_cols, encoded(RESULT), *extra_cols
    )
    games = keep_latest(deliveries, ["site_tag"], DELIVERY_ORDER).filter(
        "result IS NOT NULL AND white <> black"
    )
    return games.filter(is_player(col("white")) & is_player(col("black")))


def explode_sides(games: DataFrame) -> DataFrame:
    """Unpivot each game to one row per side, adding ``player, opponent, is_white`` and a ``score`` of 0, 0.5 or 1."""
    return games.selectExpr(
        "*",
        "stack(2, white, black, true, result / 2, black, white, false, 1 - result / 2)"
        " AS (player, opponent, is_white, score)",
    )


def aggregate_matchups(tags: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``games`` and total ``score`` by the ``keys`` columns, player and opponent."""
    sides_df = explode_sides(pairings(tags, *keys))
    return sides_df.groupBy(*keys, "player", "opponent").agg(
        count("*").alias("games"), F.sum("score").alias("score")
    )


def _rated_sides(tags: DataFrame, extra_col: Column) -> DataFrame:
    games = pairings(tags, encoded(WHITE_ELO), encoded(BLACK_ELO), extra_col)
    return explode_sides(games).withColumn(
        "elo", expr("if(is_white, white_elo, black_elo)")
    )


def records(tags: DataFrame) -> DataFrame:
    """Return each player's games, wins, draws, losses, distinct opponents, peak rating and most played opening.

    Grouping sets count games by opponent and by opening in one pass; totals use only the per-opponent rows.
    """
    counts_df = (
        _rated_sides(tags, encoded(OPENING))
        .groupingSets(
            [["player", "opponent"], ["player", "opening"]],
            "player",
            "opponent",
            "opening",
        )
        .agg(
            expr("count(*) AS games"),
            expr("count_if(score = 1) AS wins"),
            expr("count_if(score = 0.5) AS draws"),
            expr("count_if(score = 0) AS losses"),
            expr("max(elo) AS peak_elo"),
        )
    )
    return counts_df.groupBy("player").agg(
        *(
            expr(f"sum(if(opponent IS NULL, 0, {name})) AS {name}")
            for name in ("games", "wins", "draws", "losses")
        ),
        expr("count(opponent) AS opponents"),
        expr("max(peak_elo) AS peak_elo"),
        most_frequent(col("opening"), col("games")).alias("top_opening"),
    )


def rating_history(tags: DataFrame) -> DataFrame:
    """Return each player's daily min, max and last rating, and the change since their previous active day."""
    daily_df = (
        _rated_sides(tags, played_at())
        .filter("played_at IS NOT NULL AND elo IS NOT NULL")
        .groupBy("player", expr("date(played_at) AS day"))
        .agg(
            expr("count(*) AS games"),
            expr("min(elo) AS low_elo"),
            expr("max(elo) AS high_elo"),
            expr("max_by(elo, struct(played_at, record_id)) AS last_elo"),
        )
    )
    return daily_df.selectExpr(
        "*",
        "int(last_elo) - lag(last_elo) OVER (PARTITION BY player ORDER BY day) AS change",
    )


class PlayerSketches:
    """Persisted HyperLogLog sketches of each dataset's player names, which avoid rescanning earlier months."""

    # 2^14 registers: at most 16 KB per dataset, with a standard error of 0.8%.
    _REGISTER_BITS = 14

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        schema = "dataset string, deliveries bigint, sketch binary"
        self.table = DatasetTable(
            Database(spark, root, database), "player_sketches", schema
        )

    def summarise(self, tags: DataFrame) -> None:
        """Compute and upsert the sketches of the datasets in ``tags``, leaving other datasets unchanged."""
        names_df = tags.selectExpr(
            "dataset", "stack(2, true, white_tag, false, black_tag) AS (is_white, name)"
        )
        player = when(is_player(col("name")), col("name"))
        sketches_df = names_df.groupBy("dataset").agg(
            expr("count_if(is_white) AS deliveries"),
            hll_sketch_agg(player, self._REGISTER_BITS).alias("sketch"),
        )
        self.table.replace(sketches_df)

    def active_players(self) -> DataFrame:
        """Estimate distinct players per dataset and cumulatively in dataset name order, using only the sketches."""
        cumulative_sketch = hll_union_agg("sketch", True).over(
            Window.orderBy("dataset")
        )
        return self.table.read().select(
            "dataset",
            "deliveries",
            hll_sketch_estimate("sketch").alias("players"),
            hll_sketch_estimate(cumulative_sketch).alias("players_to_date"),
        )
