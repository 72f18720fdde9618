"""Schemas and reader for archives: folders with one ``<name>.parquet`` table per entry in ``SCHEMAS``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plyhouse.features import STANDARD_FEATURES, Features, stored_columns

GAME_KEY = ("dataset_id", "id")


def games_schema(features: Features) -> str:
    """Return the DDL schema of the games table: the key columns followed by one column per feature."""
    return f"id bigint, dataset_id bigint, {stored_columns(features)}"


SCHEMAS = {
    "games": games_schema(STANDARD_FEATURES),
    "datasets": "id bigint, name string, ingested_at timestamp_ntz, game_count bigint",
    "dump_blocks": "file_name string, block_no bigint, payload binary",
    "pgn_games": "record_id bigint, dataset string, pgn string",
    "study_games": "record_id bigint, dataset string, pgn string",
    "questions": "question_id bigint, question string",
    "game_tags": """record_id bigint, received_at timestamp_ntz, dataset string, event_tag string, site_tag string,
        white_tag string, black_tag string, result_tag string, utc_date_tag string, utc_time_tag string,
        white_elo_tag string, black_elo_tag string, white_rating_diff_tag string, black_rating_diff_tag string,
        eco_tag string, opening_tag string, time_control_tag string, termination_tag string""",
    "predict_requests": """request_id bigint, requested_at timestamp_ntz, white_elo int, black_elo int, eco string,
        time_control string""",
    "model_tensors": "tensor string, dims array<int>, vals array<float>",
    "model_files": "file_name string, payload binary, scaler_mean array<float>, scaler_scale array<float>",
    "train_runs": """run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, run_status string, epochs int,
        batch_size int, learning_rate double, hidden_dimensions string, dropout_rate double, n_train bigint,
        n_val bigint, device string, dataset_summary string""",
    "run_metrics": "run_id string, metric string, epoch_no int, metric_value double, logged_at timestamp_ntz",
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an archive table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )
