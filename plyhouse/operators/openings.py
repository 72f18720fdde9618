"""Opening reports over stored games.

Each report partially aggregates games by opening in the scan tasks, so popular openings do not skew
the shuffle. Window functions and top-N queries run only on the aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    substring,
)

from plyhouse.functions import codecs, measures
from plyhouse.operators.inventory import extract_month
from plyhouse.operators.parsing import select_with_pushdown_barrier
from plyhouse.sources.landing import MONTHLY_PREFIX


def most_played_openings(games: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` openings by game count. Games with a null opening form one group."""
    counts = games.groupBy("opening").agg(count("*").alias("games"))
    return counts.orderBy(desc("games"), asc_nulls_last("opening")).limit(top_n)


def results_by_opening(games: DataFrame) -> DataFrame:
    """Compute game, win, loss and draw counts and White's win rate per opening. ``games`` may be a stream."""
    return (
        games.groupBy("opening")
        .agg(*measures.result_counts())
        .select("*", measures.white_win_rate())
    )


def best_for_white(
    results: DataFrame, top_n: int = 10, games_threshold: int = 100
) -> DataFrame:
    """Return the ``top_n`` ``results_by_opening`` rows by White's win rate, among those exceeding ``games_threshold``."""
    eligible = results.filter(col("total_games") > games_threshold)
    return eligible.orderBy(desc("white_win_rate"), asc_nulls_last("opening")).limit(
        top_n
    )


def with_ranks(
    results: DataFrame, top_n: int = 10, games_threshold: int = 100
) -> DataFrame:
    """Add each opening's ``best_for_white`` rank to ``results_by_opening`` as ``place``, or null if unranked."""
    rank_window = Window.orderBy(desc("white_win_rate"), asc_nulls_last("opening"))
    top_openings = best_for_white(results, top_n, games_threshold)
    ranks = top_openings.select(
        col("opening").alias("leader"), row_number().over(rank_window).alias("place")
    )
    return results.join(ranks, expr("opening <=> leader"), "left").drop("leader")


def best_by_level(games: DataFrame, top_n: int = 3, band_width: int = 200) -> DataFrame:
    """Return the ``top_n`` openings per colour, speed and rating band by the Wilson lower bound of their win rate."""
    player_results = games.filter(
        "result BETWEEN 0 AND 2 AND opening IS NOT NULL"
    ).select(
        "opening",
        codecs.speed(col("time_control")).alias("speed"),
        expr(
            "stack(2, 'white', white_elo, result = 2, 'black', black_elo, result = 0) AS (colour, elo, won)"
        ),
    )
    counts = (
        player_results.filter("elo IS NOT NULL")
        .groupBy(
            "colour",
            "speed",
            measures.floor_to(col("elo"), band_width).alias("band"),
            "opening",
        )
        .agg(expr("count(*) AS games"), expr("count_if(won) AS wins"))
        .filter("wins > 0")
        .withColumn(
            "lower_bound", measures.wilson_lower_bound(col("wins"), col("games"))
        )
    )
    rank_window = Window.partitionBy("colour", "speed", "band").orderBy(
        desc("lower_bound"), desc("games"), "opening"
    )
    top_openings = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return top_openings.select(
        "colour", "speed", "band", "place", "opening", "games", "wins", "lower_bound"
    )


def results_by_family(games: DataFrame) -> DataFrame:
    """Aggregate results by opening family (the name before the first colon), including its most played variation."""
    total_games, *outcome_counts = measures.summed_result_counts()
    families = (
        results_by_opening(games)
        .groupBy(expr("trim(substring_index(opening, ':', 1)) AS family"))
        .agg(
            total_games,
            count("opening").alias("openings"),
            *outcome_counts,
            measures.most_frequent(col("opening"), col("total_games")).alias(
                "top_opening"
            ),
        )
    )
    return families.select(
        *families.columns[:-1], measures.white_win_rate(), "top_opening"
    )


def results_by_eco(games: DataFrame) -> DataFrame:
    """Roll up results by ECO code, by ECO letter and overall. Missing and invalid codes show as ``?``."""
    code = coalesce(codecs.decode_eco(col("eco")), lit("?"))
    by_code = (
        games.groupBy("eco").agg(*measures.result_counts()).withColumn("code", code)
    )
    eco_rollup = by_code.withColumn("letter", substring("code", 1, 1)).rollup(
        "letter", "code"
    )
    return eco_rollup.agg(*measures.summed_result_counts()).select(
        expr(
            "CASE WHEN code IS NOT NULL THEN 'code' WHEN letter IS NOT NULL THEN 'letter' ELSE 'all' END AS level"
        ),
        expr("coalesce(code, letter, 'All') AS label"),
        *["total_games", "white_wins", "black_wins", "draws"],
        measures.white_win_rate(),
    )


def monthly_trends(
    games: DataFrame, datasets: DataFrame, prefix: str = MONTHLY_PREFIX
) -> DataFrame:
    """Compute each opening's share and rank per monthly dataset, and its share in the previous calendar month.

    ``previous_share`` is 0 if the opening was not played in the previous month, and null if that month has no games.
    """
    months = select_with_pushdown_barrier(
        datasets,
        col("id").alias("dataset_id"),
        extract_month(col("name"), prefix).alias("month"),
    )
    months = months.dropna().selectExpr(
        "*", "int(left(month, 4)) * 12 + int(right(month, 2)) AS month_no"
    )
    counts = (
        games.groupBy("dataset_id", "opening")
        .count()
        .join(months, "dataset_id")
        .repartition("month_no")
        .groupBy("month_no", "month", "opening")
        .agg(F.sum("count").alias("games"))
    )
    ranked = counts.selectExpr(
        "*",
        "games / sum(games) OVER (PARTITION BY month_no) AS share",
        "rank() OVER (PARTITION BY month_no ORDER BY games DESC) AS place",
    ).selectExpr(
        "*",
        "sum(share) OVER (PARTITION BY opening ORDER BY month_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS earlier",
    )
    previous_month_totals = counts.groupBy(expr("month_no + 1 AS month_no")).agg(
        F.sum("games").alias("games_before")
    )
    return ranked.join(previous_month_totals, "month_no", "left").selectExpr(
        "month",
        "opening",
        "games",
        "share",
        "place",
        "if(games_before > 0, nvl(earlier, 0), NULL) AS previous_share",
    )


def most_played_codes(games: DataFrame, top_n: int = 20) -> list[int]:
    """Return the ``top_n`` valid ECO codes by game count."""
    counts = (
        games.filter(col("eco").between(0, codecs.ECO_CODES - 1)).groupBy("eco").count()
    )
    return [
        row.eco for row in counts.orderBy(desc("count"), "eco").limit(top_n).collect()
    ]
