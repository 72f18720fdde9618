"""Tests that streaming jobs are idempotent when a micro-batch is replayed after a crash."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr
from plyhouse.ml.inputs import CleanGames
from plyhouse.ml.model import OutcomeModel
from plyhouse.ml.pipeline import build_input_scaler
from plyhouse.plans import scoring, streams, streams_sql
from plyhouse.plans.workspace import load_saved_model
from plyhouse.sources.archive import read_table
from plyhouse.streaming.feeds import replay
from plyhouse.streaming.learning import OnlineTraining
from plyhouse.streaming.predictions import PredictionJob
from plyhouse.streaming.summaries import DailyActivity, OpeningResults
from plyhouse.streaming.upserts import CurrentGames, PlayerRatings
from tests import brute_force
from tests.support import assert_same_rows, query_duckdb, read_table_rows
from tests.test_scoring import ReferencePredictions


def make_crashing_job(job_type):
    """Subclass the job to crash once and restart, after writing its second batch but before Spark commits it."""

    class CrashingJob(job_type):
        crashes = 0

        def write_batch(self, batch, batch_id):
            super().write_batch(batch, batch_id)
            if batch_id == 1 and not self.crashes:
                raise RuntimeError("power cut")

        def catch_up(self, stream):
            try:
                super().catch_up(stream)
            except StreamingQueryException:
                self.crashes += 1
                super().catch_up(stream)

    return CrashingJob


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (OpeningResults, "games", streams_sql.PLACED_OPENINGS),
        (DailyActivity, "game_tags", streams_sql.DAILY_ACTIVITY),
        (CurrentGames, "game_tags", streams_sql.CURRENT_GAMES),
        (PlayerRatings, "game_tags", streams_sql.CURRENT_RATINGS),
    ],
    ids=["openings", "activity", "games", "ratings"],
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, awkward, tmp_path, job_type, table, statement
):
    job = make_crashing_job(job_type)(spark, tmp_path)
    replay(read_table(spark, awkward, table), job, waves=4)
    assert job.crashes == 1
    assert_same_rows(job.report(), query_duckdb(awkward, statement).fetchall())
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    ("job_type", "table", "chosen", "partitions"),
    [
        (OpeningResults, "games", None, 8),
        (OpeningResults, "games", 3, 3),
        (DailyActivity, "game_tags", None, 2),
    ],
    ids=["free text", "chosen", "calendar"],
)
def test_state_partition_count_uses_job_default_or_override(
    spark, small, tmp_path, job_type, table, chosen, partitions
):
    job = job_type(spark, tmp_path, chosen)
    replay(read_table(spark, small, table), job, waves=1)
    state_df = spark.read.format("statestore").load(f"{job.root}/checkpoint")
    assert state_df.select("partition_id").distinct().count() == partitions


@pytest.mark.parametrize(
    ("job_type", "table"), [(CurrentGames, "games"), (PlayerRatings, "ratings")]
)
def test_deltas_are_auto_compacted_and_close_leaves_one_row_per_key(
    spark, small, tmp_path, job_type, table
):
    job = job_type(spark, tmp_path)
    replay(read_table(spark, small, "game_tags"), job, waves=4)
    assert any("/folded/" in file for file in job.report().inputFiles())
    expected = job.report().collect()
    job.close()
    stored_df = spark.read.parquet(f"{tmp_path}/{table}", recursiveFileLookup=True)
    assert_same_rows(stored_df.select(job.report().columns), expected)


def test_close_preserves_previous_run_deltas_and_replay_is_idempotent(
    spark, small, tmp_path
):
    tags_df = read_table(spark, small, "game_tags")
    CurrentGames(spark, tmp_path).write_batch(tags_df.filter("record_id % 4 > 0"), 0)
    job = CurrentGames(spark, tmp_path)
    for _ in range(2):
        job.write_batch(tags_df.filter("record_id % 4 = 0"), 1)
        job.close()
    assert job.games.deltas.parts() == [0]
    assert_same_rows(
        job.report(), query_duckdb(small, streams_sql.CURRENT_GAMES).fetchall()
    )


def test_records_without_site_tag_are_quarantined_exactly_once(
    spark, awkward, tmp_path
):
    job = make_crashing_job(CurrentGames)(spark, tmp_path)
    replay(read_table(spark, awkward, "game_tags"), job)
    assert_same_rows(
        job.unidentified.read(),
        query_duckdb(
            awkward, "FROM game_tags WHERE coalesce(site_tag, '') IN ('', '?')"
        ).fetchall(),
    )


def test_retried_requests_are_deduplicated_across_batches_and_restarts(
    spark, awkward, tmp_path
):
    job = make_crashing_job(PredictionJob)(
        spark, tmp_path, load_saved_model(spark, awkward)
    )
    replay(read_table(spark, awkward, "predict_requests"), job, waves=4)
    assert_same_rows(
        job.report().drop("requested_at"),
        scoring.outcome_predict(spark, awkward).collect(),
    )
    assert job.answers.read().filter("p_white IS NULL").isEmpty()


def test_model_monitor_scores_clean_games_and_counts_all_games(spark, archive):
    reference = ReferencePredictions(archive)
    dataset_names = {
        row["id"]: row["name"] for row in read_table_rows(archive, "datasets")
    }
    metrics = zip(
        reference.losses(reference.saved),
        reference.saved.argmax(axis=1) == reference.results,
    )
    metrics_by_dataset = brute_force.group_by_key(
        zip((game["dataset_id"] for game in reference.games), metrics)
    )
    expected = []
    for dataset_id, games in brute_force.group_by_key(
        (game["dataset_id"], game) for game in read_table_rows(archive, "games")
    ).items():
        means = [
            float(sum(values) / len(values))
            for values in zip(*metrics_by_dataset[dataset_id])
        ] or [None, None]
        expected.append(
            (
                dataset_id,
                dataset_names.get(dataset_id),
                len(games),
                len(metrics_by_dataset[dataset_id]),
                *means,
            )
        )
    assert_same_rows(streams.stream_model_monitor(spark, archive), expected)


@pytest.fixture
def games(spark, awkward):
    return read_table(spark, awkward, "games").filter("dataset_id <= 4")


@pytest.fixture
def datasets(spark):
    return lambda: spark.range(1, 5).selectExpr("id", "string(id) AS name")


def test_online_training_is_independent_of_batching_and_crashes(
    spark, games, datasets, tmp_path
):
    single_batch_job = OnlineTraining(spark, tmp_path / "a", datasets)
    crashing_job = make_crashing_job(OnlineTraining)(spark, tmp_path / "b", datasets)
    replay(games, single_batch_job, waves=1)
    # Dataset 2 spans the first three micro-batches, and dataset 4 spans the last two.
    batch_index = expr(
        "array(0, pmod(hash(id), 3), 2, 2 + pmod(hash(id), 2))[dataset_id - 1]"
    )
    replay(games, crashing_job, waves=4, wave=batch_index)
    assert [update.dataset for update in crashing_job.lessons()] == ["1", "2", "3"]
    for job in (single_batch_job, crashing_job):
        job.close()
    scaler = build_input_scaler().fit(CleanGames().transform(games))
    assert sum(update.games for update in crashing_job.lessons()) == scaler.games
    assert_same_rows(
        crashing_job.report(), single_batch_job.report().collect(), tolerance=1e-6
    )
    assert np.array(
        crashing_job.models.load(OutcomeModel).scaler.moments
    ) == pytest.approx(np.array(scaler.moments))


def test_online_training_ignores_games_from_unregistered_datasets(
    spark, awkward, empty
):
    registered_games = [
        game
        for game in brute_force.read_clean_games(awkward)
        if game["dataset_id"] != 40
    ]
    assert sum(
        row.games for row in streams.stream_outcome_train(spark, awkward).collect()
    ) == len(registered_games)
    assert streams.stream_outcome_train(spark, empty).isEmpty()
