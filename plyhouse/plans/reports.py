"""Reports on the stored games: opening and rating statistics, and named, parameterized and natural language queries."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plyhouse.errors import UnknownReportError
from plyhouse.operators import openings, question_table, questions, sql
from plyhouse.operators import ratings as rating_reports
from plyhouse.runtime import literal_table
from plyhouse.sources.archive import read_table

log = logging.getLogger(__name__)

REPORT_REQUESTS = (
    "common-openings",
    "opening_winrates",
    "ratings",
    "elo-diff-winrates",
    "debug",
    "top-players",
)

OPENINGS_IN_RANGE = """
SELECT
    opening,
    count(*) AS total_games,
    count_if(result = 2) AS white_wins,
    CAST(CAST(count_if(result = 2) AS DECIMAL(20, 0)) / count(*) AS DECIMAL(4, 3)) AS white_win_rate
FROM games
WHERE white_elo BETWEEN :min_elo AND :max_elo
    AND black_elo BETWEEN :min_elo AND :max_elo
    AND time_control BETWEEN :min_seconds AND :max_seconds
    AND dataset_id IN (SELECT id FROM datasets WHERE name >= :first_dataset)
GROUP BY opening
"""
CLUB_BLITZ = {
    "min_elo": 1800,
    "max_elo": 2000,
    "min_seconds": 180,
    "max_seconds": 599,
    "first_dataset": "standard_rated_2022-01",
}
CLUB_BLITZ_QUESTION = (
    "Which openings are the most successful in blitz for players rated 1800 to 2000?"
)


def _store_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in ("games", "datasets")}


def common_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most played openings."""
    return openings.most_played_openings(read_table(spark, folder, "games"))


def opening_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten openings by White's win rate, among those with more than 100 games."""
    return openings.best_for_white(
        openings.results_by_opening(read_table(spark, folder, "games"))
    )


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean rating per colour and the overall minimum and maximum ratings."""
    return rating_reports.summary(read_table(spark, folder, "games"))


def elo_diff_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute White's win rate for each of five rating difference buckets."""
    return rating_reports.winrates_by_gap(read_table(spark, folder, "games"))


def game_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored games."""
    return read_table(spark, folder, "games").selectExpr("count(*) AS count")


def named_query(
    spark: SparkSession, folder: str, requests: Sequence[str] = REPORT_REQUESTS
) -> DataFrame:
    """Run reports by name and union their rows as strings. An unknown name yields one row listing the valid names."""
    reports = sql.ReportFolder()
    tables = {"games": read_table(spark, folder, "games")}
    results, unknown_rows = {}, []
    for report_name in requests:
        try:
            results[report_name] = reports.run(tables, report_name)
        except UnknownReportError as error:
            log.warning("%s", error)
            unknown_rows.append((report_name, 0, False, reports.names()))
    unknown_df = literal_table(
        spark,
        unknown_rows,
        "request string, row_no int, found boolean, cells array<string>",
    )
    return (
        unknown_df.union(
            sql.union_reports(results).selectExpr("report", "row_no", "true", "cells")
        )
        if results
        else unknown_df
    )


def sql_query(
    spark: SparkSession,
    folder: str,
    statement: str = OPENINGS_IN_RANGE,
    parameters: Mapping[str, Any] = CLUB_BLITZ,
) -> DataFrame:
    """Run a parameterized SQL statement. Defaults to opening win rates in blitz for ratings from 1800 to 2000."""
    return sql.run_sql(_store_tables(spark, folder), statement, parameters)


def natural_language_query(
    spark: SparkSession, folder: str, question: str = CLUB_BLITZ_QUESTION
) -> DataFrame:
    """Answer a natural language question, adding the question and its validated SQL to each result row."""
    answer = questions.ask(_store_tables(spark, folder), question)
    return answer.rows.select(
        "*", lit(question).alias("question"), lit(answer.sql).alias("sql")
    )


def question_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user question with its answer or rejection reason."""
    questions_df = read_table(spark, folder, "questions")
    return question_table.answer_questions(
        **_store_tables(spark, folder), questions=questions_df
    )


def best_openings_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three openings per colour, speed and rating band, by the win rate's lower confidence bound."""
    return openings.best_by_level(read_table(spark, folder, "games"))


def opening_family_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate results by opening family, including each family's most played variation."""
    return openings.results_by_family(read_table(spark, folder, "games"))


def eco_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up results by ECO code, with subtotals per letter and a grand total."""
    return openings.results_by_eco(read_table(spark, folder, "games"))


def opening_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each opening's share of games and rank by month."""
    return openings.monthly_trends(**_store_tables(spark, folder))


def speed_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute win, draw and upset rates by speed and rating band."""
    return rating_reports.outcomes_by_speed(read_table(spark, folder, "games"))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Build a rating histogram per speed, with cumulative shares."""
    return rating_reports.histogram(read_table(spark, folder, "games"))


def elo_expectation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare White's actual score with the expected Elo score, by rating difference."""
    return rating_reports.actual_vs_expected_score(read_table(spark, folder, "games"))


def rating_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate rating percentiles per speed and overall, using a bounded-size summary."""
    return rating_reports.percentiles(read_table(spark, folder, "games"))


def sampled_winrates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate win rates by rating difference from a 10% sample of games, with margins of error."""
    return rating_reports.preview_winrates_by_gap(read_table(spark, folder, "games"))
