"""Feature preparation and model training on the archive's games, and reports on past training runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from plyhouse.features import STANDARD_FEATURES, UTC_HOUR
from plyhouse.ml import baseline, chances, opening_models, runlog, workflows
from plyhouse.ml.inputs import (
    STANDARD_INPUTS,
    CleanGames,
    Inputs,
    sample_validation,
    with_split,
)
from plyhouse.ml.model import OutcomeModel
from plyhouse.ml.persistence import ModelFolder
from plyhouse.ml.pipeline import OutcomePipeline, build_input_scaler
from plyhouse.ml.scaler import ScalerModel
from plyhouse.ml.scoring import PROBABILITY_COLUMNS, score_and_compare
from plyhouse.operators.boards import OPENING_PLIES
from plyhouse.operators.parsing import encode_tags
from plyhouse.plans.workspace import (
    new_model_folder,
    new_run_log,
    open_landing,
    open_run_log,
    open_store,
    load_saved_model,
)
from plyhouse.runtime import literal_table, materialize_with_metrics
from plyhouse.sources.archive import read_table
from plyhouse.sources.store import collect_datasets

HIDDEN_WIDTH_GRID = ((256, 128, 64), (64, 32))
LEARNING_RATE_GRID = (0.001, 0.01)


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the numeric features, categorical features and label for each clean game."""
    return STANDARD_INPUTS.training_rows(
        read_table(spark, folder, "games"), keep=["id"]
    )


def _saved_scaler(games: DataFrame) -> ModelFolder:
    registry = new_model_folder(games.sparkSession)
    registry.save(build_input_scaler().fit(CleanGames().transform(games)))
    return registry


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a scaler, then return the stored mean and scale of each numeric feature."""
    scaler = _saved_scaler(read_table(spark, folder, "games")).load(ScalerModel)
    feature_stats = zip(STANDARD_INPUTS.numeric, scaler.moments)
    rows = (
        (name, stats.games, stats.mean, stats.scale)
        for name, stats in feature_stats
        if stats.games
    )
    return literal_table(
        spark, rows, "feature string, games bigint, mean double, scale double"
    )


def scaler_transform(
    spark: SparkSession, folder: str, scaler_folder: str | None = None
) -> DataFrame:
    """Standardise the clean games with a saved scaler. If ``scaler_folder`` is unset, fit one on these games first."""
    games = read_table(spark, folder, "games")
    scaler = (
        ModelFolder(spark, scaler_folder) if scaler_folder else _saved_scaler(games)
    ).load(ScalerModel)
    scaled_df = scaler.transform(CleanGames().transform(games)).select(
        "id", *scaler.getOutputCols(), "eco", "result"
    )
    return scaled_df.toDF("id", "white_z", "black_z", "time_z", "eco", "result")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the clean games 90/10 into training and validation sets, with exact stratification by result."""
    clean_df = read_table(spark, folder, "games").filter(STANDARD_INPUTS.is_clean())
    return with_split(clean_df, sample_validation(clean_df)).select(
        "id", "result", "split", "class_val_rows"
    )


def train_on_archive(
    spark: SparkSession, folder: str, run_log: runlog.RunLog
) -> OutcomeModel:
    """Train, log and save the standard model. The archive's store is only read, so no working copy is needed."""
    games = read_table(spark, folder, "games")
    datasets = collect_datasets(read_table(spark, folder, "datasets"))
    return workflows.fit_and_log(
        OutcomePipeline(), games, new_model_folder(spark), run_log, datasets
    )[0]


def outcome_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train the network on all stored games, save it, log the run, and return per-epoch metrics."""
    run = train_on_archive(spark, folder, new_run_log(spark)).run
    rows = (
        (epoch, run.data.n_train, run.data.n_val, *metrics)
        for epoch, *metrics in run.history
    )
    metrics_schema = (
        "train_loss double, train_acc double, val_loss double, val_acc double"
    )
    return literal_table(
        spark, rows, f"epoch int, n_train bigint, n_val bigint, {metrics_schema}"
    )


def training_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Train once, append the run to a copy of the archive's run log, and return it with the updated run count."""
    run_log = open_run_log(spark, folder)
    run = train_on_archive(spark, folder, run_log).run
    runs = run_log.runs()
    is_new_run = col("run_id") == run.run_id
    return runs.filter(is_new_run).select(
        *[
            "run_id",
            "epochs",
            "batch_size",
            "learning_rate",
            "hidden_dimensions",
            "dropout_rate",
        ],
        *["n_train", "n_val", "dataset_summary"],
        run_log.metrics()
        .filter(is_new_run)
        .groupBy()
        .count()
        .scalar()
        .alias("metric_rows"),
        run_log.runs().groupBy().count().scalar().alias("runs_logged"),
        "best_val_acc",
    )


def model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly refresh: ingest new dumps, retrain, and compare the saved and new models on the added games."""
    registry = new_model_folder(spark)
    registry.save(load_saved_model(spark, folder))
    return workflows.refresh(
        open_store(spark, folder),
        open_landing(spark, folder),
        registry,
        new_run_log(spark),
    )


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a model, then score the requests and compare with the original model's predictions."""
    model = OutcomePipeline().fit(read_table(spark, folder, "games"))
    registry = new_model_folder(spark)
    registry.save(model)
    predictions = score_and_compare(
        read_table(spark, folder, "predict_requests"),
        registry.load(OutcomeModel),
        model,
    )
    return predictions.withColumnRenamed("agrees", "same_as_trained")


def outcome_train_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a network with balanced class weights, and report per-class recall."""
    model = OutcomePipeline(balanced=True).fit(read_table(spark, folder, "games"))
    new_model_folder(spark).save(model)
    return workflows.recall_by_result(model)


def custom_feature_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a network from raw tags, with the hour of play as an additional embedding feature."""
    features = (*STANDARD_FEATURES, UTC_HOUR)
    encoded_df = encode_tags(
        read_table(spark, folder, "game_tags"), features, keep=["record_id"]
    )
    games, game_count = materialize_with_metrics(encoded_df, count("*"))
    model = OutcomePipeline(inputs=Inputs.of(features), key=["record_id"]).fit(games)
    new_model_folder(spark).save(model)
    data = model.run.data
    network = model.network
    epoch = model.run.kept_epoch
    sizes = (
        data.n_train,
        data.n_val,
        game_count - data.n_train - data.n_val,
        network.input_width,
        network.parameters,
    )
    schema = "n_train bigint, n_val bigint, dropped bigint, input_width int, parameters bigint"
    return literal_table(
        spark,
        [(*sizes, epoch.val_loss, epoch.val_acc)],
        f"{schema}, val_loss double, val_acc double",
    )


def hyperparameter_search(
    spark: SparkSession,
    folder: str,
    widths: Sequence = HIDDEN_WIDTH_GRID,
    rates: Sequence[float] = LEARNING_RATE_GRID,
) -> DataFrame:
    """Grid search hidden layer widths and learning rates on one split, log each run, and save the lowest-loss model."""
    games = read_table(spark, folder, "games")
    pipeline = OutcomePipeline()
    grid = (
        ParamGridBuilder()
        .addGrid(pipeline.network.hidden, widths)
        .addGrid(pipeline.network.learning_rate, rates)
    )
    models = workflows.fit_and_log(
        pipeline, games, new_model_folder(spark), new_run_log(spark), grid=grid.build()
    )
    rows = (
        (
            run.settings.hidden_text,
            str(run.settings.learning_rate),
            run.network.parameters,
        )
        + (
            run.data.n_train,
            run.data.n_val,
            run.kept_epoch.val_loss,
            run.kept_epoch.val_acc,
            run is models[0].run,
        )
        for run in (model.run for model in models)
    )
    schema = "hidden_dimensions string, learning_rate string, parameters bigint, n_train bigint, n_val bigint"
    return literal_table(
        spark, rows, f"{schema}, val_loss double, val_acc double, chosen boolean"
    )


def outcome_backtest(
    spark: SparkSession, folder: str, first_held_out: str = "standard_rated_2023-10"
) -> DataFrame:
    """Train on the months before ``first_held_out`` and evaluate on each held-out month."""
    games, datasets = (
        read_table(spark, folder, name) for name in ("games", "datasets")
    )
    return workflows.backtest(games, datasets, first_held_out)


def outcome_logistic_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression as a baseline for the network and return its coefficients."""
    return baseline.fit_logistic(read_table(spark, folder, "games"))


def _opening_models(texts: DataFrame, names: Sequence[str], depth: int) -> DataFrame:
    models, metrics = opening_models.train_and_test(texts, names, depth=depth)
    for model in models.values():
        new_model_folder(texts.sparkSession).save(model)
    return metrics


def move_sequence_model(
    spark: SparkSession, folder: str, depth: int = OPENING_PLIES
) -> DataFrame:
    """Train an outcome model on the opening move sequence, save it, and return held-out metrics."""
    return _opening_models(read_table(spark, folder, "pgn_games"), ["moves"], depth)


def board_state_model(
    spark: SparkSession, folder: str, depth: int = OPENING_PLIES
) -> DataFrame:
    """Train an outcome model on the board position after the opening, save it, and return held-out metrics."""
    return _opening_models(read_table(spark, folder, "pgn_games"), ["board"], depth)


def hybrid_outcome_model(
    spark: SparkSession, folder: str, depth: int = OPENING_PLIES
) -> DataFrame:
    """Train, save and compare a hybrid model (tags, opening moves and board position) and a tags-only baseline."""
    return _opening_models(
        read_table(spark, folder, "pgn_games"), ["hybrid", "tags"], depth
    )


def opening_model_study(
    spark: SparkSession, folder: str, depth: int = OPENING_PLIES
) -> DataFrame:
    """Compare tag, opening move and board position features, separately and combined, on the same study games."""
    return _opening_models(
        read_table(spark, folder, "study_games"),
        list(opening_models.model_inputs()),
        depth,
    )


def in_game_chances(
    spark: SparkSession, folder: str, first_tested: str = "standard_rated_2020-07"
) -> DataFrame:
    """Predict outcome probabilities after each engine-evaluated ply, training on datasets before ``first_tested``."""
    split = when(col("dataset") < first_tested, "train").otherwise("test")
    plies = chances.evaluated_plies(read_table(spark, folder, "pgn_games")).withColumn(
        "split", split
    )
    plies, train_count = materialize_with_metrics(
        plies.drop("dataset", "move"), count_if(col("split") == "train")
    )
    if train_count:
        scored_df = chances.with_outcome_probabilities(
            plies, chances.fit_outcome_probabilities(plies.filter("split = 'train'"))
        )
    else:
        scored_df = plies.limit(0).withColumns(
            dict.fromkeys(PROBABILITY_COLUMNS, lit(0.0))
        )
    return scored_df.select("record_id", "ply", "split", "result", *PROBABILITY_COLUMNS)


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all logged runs by their best and final validation accuracy."""
    return runlog.leaderboard(
        read_table(spark, folder, "train_runs"),
        read_table(spark, folder, "run_metrics"),
    )


def run_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """List the datasets used by each logged run, flagging those that have since been deleted or re-ingested."""
    return runlog.lineage(
        read_table(spark, folder, "train_runs"), read_table(spark, folder, "datasets")
    )
