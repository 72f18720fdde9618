"""Reports on ratings and how well they predict the results of stored games.

Ratings are smallints, so every grouping here has bounded cardinality regardless of the number of games.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, rint, sqrt, when

from plyhouse.functions import codecs, measures
from plyhouse.operators.sampling import DEFAULT_SEED, is_sampled
from plyhouse.sources.archive import GAME_KEY

_HAS_RESULT_AND_RATINGS = (
    "result BETWEEN 0 AND 2 AND white_elo IS NOT NULL AND black_elo IS NOT NULL"
)


def summary(games: DataFrame) -> DataFrame:
    """Return one row with the mean rating per colour and the overall minimum and maximum rating."""
    return games.agg(
        *(
            measures.exact_ratio(F.sum(column), count(column), 7, 2).alias(
                f"avg_{column}"
            )
            for column in ("white_elo", "black_elo")
        ),
        expr("least(min(white_elo), min(black_elo)) AS min_elo"),
        expr("greatest(max(white_elo), max(black_elo)) AS max_elo"),
    )


def _results_by_gap_bucket(games: DataFrame) -> DataFrame:
    bucket = measures.gap_bucket(measures.rating_gap()).alias("bucket")
    return games.groupBy(bucket).agg(*measures.result_counts())


def winrates_by_gap(games: DataFrame, drop_unrated: bool = False) -> DataFrame:
    """Compute White's win rate in five rating gap buckets.

    Games with a missing rating fall into the last bucket, ``> 200``, unless ``drop_unrated`` is set.
    """
    if drop_unrated:
        games = games.dropna(subset=["white_elo", "black_elo"])
    return _results_by_gap_bucket(games).select(
        "bucket", "total_games", measures.white_win_rate()
    )


def preview_winrates_by_gap(
    games: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate ``winrates_by_gap`` from a sample, with the margin of error at 95% confidence."""
    counts_df = _results_by_gap_bucket(
        games.filter(is_sampled(fraction, GAME_KEY, seed))
    )
    sample_size = col("total_games")
    rate = expr("white_wins / total_games")
    return counts_df.select(
        "bucket",
        sample_size.alias("sampled"),
        rint(sample_size / fraction).cast("bigint").alias("estimated_games"),
        rate.alias("white_win_rate"),
        (measures.Z_95 * sqrt(rate * (1 - rate) / sample_size)).alias("margin"),
    )


def outcomes_by_speed(
    games: DataFrame, band_width: int = 200, upset_gap: int = 200
) -> DataFrame:
    """Compute win, draw and upset rates per speed and mean rating band."""
    gap = measures.rating_gap()
    underdog_won = col("result") == when(gap > 0, codecs.BLACK_WINS).otherwise(
        codecs.WHITE_WINS
    )
    band = measures.floor_to(expr("(int(white_elo) + black_elo) / 2"), band_width)
    return (
        games.filter(_HAS_RESULT_AND_RATINGS)
        .groupBy(codecs.speed(col("time_control")).alias("speed"), band.alias("band"))
        .agg(
            expr("count(*) AS games"),
            expr("count_if(result = 2) / count(*) AS white_rate"),
            expr("count_if(result = 1) / count(*) AS draw_rate"),
            expr("count_if(result = 0) / count(*) AS black_rate"),
            avg(when(F.abs(gap) > upset_gap, underdog_won.cast("int"))).alias(
                "upset_rate"
            ),
        )
    )


def actual_vs_expected_score(games: DataFrame, step: int = 25) -> DataFrame:
    """Compare White's actual score with the Elo expected score, in rating gap buckets of width ``step``."""
    rated_df = games.filter(_HAS_RESULT_AND_RATINGS)
    results_by_gap = rated_df.groupBy(measures.rating_gap().alias("lead")).agg(
        *measures.result_counts()
    )
    expected_points = measures.expected_score(col("lead")) * col("total_games")
    return results_by_gap.groupBy(
        measures.floor_to(col("lead"), step).alias("gap")
    ).agg(
        expr("sum(total_games) AS games"),
        expr("sum(white_wins + draws / 2) / sum(total_games) AS actual_score"),
        (F.sum(expected_points) / F.sum("total_games")).alias("expected_score"),
        expr("sum(draws) / sum(total_games) AS draw_rate"),
    )


def _observed_ratings(games: DataFrame) -> DataFrame:
    """Unpivot both colours' ratings to one row per non-null rating, with the game's speed."""
    speed = codecs.speed(col("time_control")).alias("speed")
    return games.select(speed, expr("stack(2, white_elo, black_elo) AS rating")).filter(
        "rating IS NOT NULL"
    )


def histogram(games: DataFrame, bin_width: int = 100) -> DataFrame:
    """Count ratings per speed and bin, with each bin's share and cumulative share within its speed."""
    bins = _observed_ratings(games).groupBy(
        "speed", measures.floor_to(col("rating"), bin_width).alias("bin")
    )
    total_sql = "sum(ratings) OVER (PARTITION BY speed)"
    return bins.agg(count("*").alias("ratings")).selectExpr(
        "*",
        f"ratings / {total_sql} AS share",
        f"sum(ratings) OVER (PARTITION BY speed ORDER BY bin) / {total_sql} AS cumulative_share",
    )


def percentiles(
    games: DataFrame, percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute rating percentiles (1 to 100) per speed and across ``All`` speeds.

    Percentiles are derived from per-rating counts. These are mergeable like a quantile sketch and about
    as small, but are exact and cheaper to compute.
    """
    counts_df = (
        _observed_ratings(games)
        .groupBy("speed", "rating")
        .agg(count("*").alias("ratings"))
    )
    by_speed = counts_df.selectExpr(
        "explode(array(speed, 'All')) AS speed", "rating", "ratings"
    ).repartition("speed")
    cumulative_df = (
        by_speed.groupBy("speed", "rating")
        .agg(F.sum("ratings").alias("ratings"))
        .selectExpr(
            "*",
            "sum(ratings) OVER (PARTITION BY speed) AS observations",
            "sum(ratings) OVER (PARTITION BY speed ORDER BY rating) AS reached",
        )
    )
    return (
        cumulative_df.withColumn("percent", explode(lit(list(percents))))
        .filter(
            "100 * (reached - ratings) < percent * observations AND percent * observations <= 100 * reached"
        )
        .select("speed", "percent", "observations", "rating")
    )
