"""Rates, buckets and rating formulas shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

# A player rated this much higher is expected to score ten times as many points as the opponent.
ELO_SCALE = 400.0

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

# Inclusive upper bound of each rating gap bucket (White minus Black).
GAP_BUCKETS = {"< -200": -201, "-200 to -50": -50, "-50 to 50": 50, "50 to 200": 200}
LAST_GAP_BUCKET = "> 200"


def exact_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide two integers and return a ``decimal(precision, scale)``, rounding half away from zero.

    Decimal division avoids floating-point errors that would round a quotient such as 0.4985 the wrong way.
    """
    return try_divide(numerator.cast("decimal(20,0)"), denominator).cast(
        f"decimal({precision},{scale})"
    )


def result_counts() -> list[Column]:
    """Return aggregate expressions that count games by result. Unknown results count only in ``total_games``."""
    return [
        expr("count(*) AS total_games"),
        expr("count_if(result = 2) AS white_wins"),
        expr("count_if(result = 0) AS black_wins"),
        expr("count_if(result = 1) AS draws"),
    ]


def summed_result_counts() -> list[Column]:
    """Return aggregate expressions that roll up ``result_counts`` rows to a coarser grain."""
    return [
        F.sum(name).alias(name)
        for name in ("total_games", "white_wins", "black_wins", "draws")
    ]


def white_win_rate() -> Column:
    """Compute White's win rate over all games in a ``result_counts`` row, to three decimal places."""
    return exact_ratio(col("white_wins"), col("total_games"), 4, 3).alias(
        "white_win_rate"
    )


def most_frequent(value: Column, occurrences: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by ascending sort order."""
    return min_by(value, when(value.isNotNull(), struct(-occurrences, value)))


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return (floor(value / step) * step).cast("int")


def rating_gap() -> Column:
    """Return White's rating minus Black's, casting to int first to avoid smallint overflow."""
    return expr("int(white_elo) - int(black_elo)")


def gap_bucket(gap: Column) -> Column:
    """Return the bucket label for a rating gap. Null gaps are assigned to the last bucket."""
    cases = [when(gap <= limit, label) for label, limit in GAP_BUCKETS.items()]
    return coalesce(*cases, lit(LAST_GAP_BUCKET))


def expected_score(rating_diff: Column) -> Column:
    """Compute the Elo expected score (0 to 1) for a player rated ``rating_diff`` above the opponent."""
    return 1 / (1 + F.pow(lit(10.0), rating_diff / -ELO_SCALE))


def wilson_lower_bound(wins: Column, games: Column, z: float = Z_95) -> Column:
    """Compute the lower bound of the Wilson score interval for a win rate, which ranks 90 of 100 above 1 of 1."""
    deviation = sqrt(wins * ((games - wins) / games) + z * z / 4)
    return (wins + z * z / 2 - z * deviation) / (games + z * z)
