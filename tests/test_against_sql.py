"""Compare every job that has a SQL equivalent against its reference query in DuckDB."""

import pytest

from plyhouse.plans import (
    dumps,
    dumps_sql,
    ingestion,
    ingestion_sql,
    maintenance,
    maintenance_sql,
    parsing,
    parsing_sql,
    players,
    players_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_same_rows, query_duckdb, get_physical_plan

STATEMENTS = {
    dumps.dump_inventory: dumps_sql.DUMP_LISTING,
    dumps.latest_dump: dumps_sql.NEWEST_DUMP,
    dumps.ingest_guard: dumps_sql.INGEST_VERDICTS,
    ingestion.dataset_list: ingestion_sql.DATASET_LISTING,
    ingestion.dataset_count_audit: ingestion_sql.COUNT_AUDIT,
    ingestion.dataset_delete: ingestion_sql.STORE_AFTER_DELETES,
    ingestion.dataset_delete_all: ingestion_sql.EMPTIED_STORE,
    maintenance.games_purge: maintenance_sql.STORE_AFTER_PURGE,
    maintenance.opening_names_merge: maintenance_sql.MERGED_OPENINGS,
    parsing.pgn_headers: parsing_sql.HEADER_TAGS,
    parsing.games_encode: parsing_sql.ENCODED_GAMES,
    parsing.games_decode: parsing_sql.DECODED_GAMES,
    parsing.custom_feature: parsing_sql.GAMES_WITH_TERMINATION,
    parsing.ingest_validated: parsing_sql.VALIDATION_VERDICTS,
    parsing.tag_quality: parsing_sql.TAG_PROFILE,
    reports.common_openings: reports_sql.MOST_PLAYED_OPENINGS,
    reports.opening_winrates: reports_sql.BEST_OPENINGS_FOR_WHITE,
    reports.ratings: reports_sql.RATING_SUMMARY,
    reports.elo_diff_winrates: reports_sql.WINRATES_BY_GAP,
    reports.game_count: reports_sql.GAME_COUNT,
    reports.named_query: reports_sql.REPORTS_AS_TEXT,
    reports.sql_query: reports_sql.CLUB_BLITZ_OPENINGS,
    reports.best_openings_by_level: reports_sql.BEST_OPENINGS_BY_LEVEL,
    reports.opening_family_winrates: reports_sql.RESULTS_BY_FAMILY,
    reports.eco_winrates: reports_sql.RESULTS_BY_ECO,
    reports.opening_trends: reports_sql.MONTHLY_OPENING_TRENDS,
    reports.speed_outcomes: reports_sql.OUTCOMES_BY_SPEED,
    reports.rating_distribution: reports_sql.RATING_HISTOGRAM,
    reports.rating_quantiles_approx: reports_sql.RATING_PERCENTILES,
    reports.elo_expectation: reports_sql.SCORE_AGAINST_EXPECTATION,
    players.player_records: players_sql.PLAYER_RECORDS,
    players.player_rating_history: players_sql.DAILY_RATINGS,
    training.training_rows: training_sql.TRAINING_ROWS,
    training.scaler_fit: training_sql.SCALER_STATISTICS,
    training.scaler_transform: training_sql.SCALED_GAMES,
    training.run_leaderboard: training_sql.RUN_LEADERBOARD,
    training.run_lineage: training_sql.RUN_LINEAGE,
    scoring.feature_drift: scoring_sql.INPUT_DRIFT,
    streams.stream_opening_winrates: streams_sql.PLACED_OPENINGS,
    streams.stream_daily_activity: streams_sql.DAILY_ACTIVITY,
    streams.stream_games_upsert: streams_sql.CURRENT_GAMES,
    streams.stream_player_ratings: streams_sql.CURRENT_RATINGS,
}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, archive, job):
    actual_df = job(spark, archive)
    expected = query_duckdb(archive, STATEMENTS[job])
    assert actual_df.columns == [column[0] for column in expected.description]
    assert not any(
        join in get_physical_plan(actual_df)
        for join in ("CartesianProduct", "NestedLoopJoin")
    )
    assert_same_rows(actual_df, expected.fetchall())
