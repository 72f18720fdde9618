"""Outcome models based on opening features: the opening plies, the resulting position, or both plus the PGN tags.

They use the same network and trainer as the standard model; only the declared inputs differ. Moves
after the opening are excluded to avoid target leakage.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    get,
    lit,
    ln,
    nvl,
    when,
    xxhash64,
)

from plyhouse.features import Embedded, Numeric
from plyhouse.functions.measures import rating_gap
from plyhouse.ml.evaluation import quality_aggregates, with_predictions
from plyhouse.ml.inputs import STANDARD_INPUTS, Inputs
from plyhouse.ml.model import OutcomeModel
from plyhouse.ml.pipeline import OutcomePipeline
from plyhouse.ml.training import Settings
from plyhouse.operators.boards import (
    OPENING_PLIES,
    SQUARE_LETTERS,
    material,
    squares_after,
)
from plyhouse.operators.parsing import parse_games, with_plies
from plyhouse.operators.sampling import DEFAULT_SEED, is_sampled
from plyhouse.runtime import materialize_with_metrics

# Number of hash buckets for plies, which keeps the model size independent of the data. Code 0 pads short games.
PLY_CODES = 2048

# Sentinel code used for every square when a game is too short or its opening contains an illegal move.
NO_BOARD = len(SQUARE_LETTERS)

OPENING_SETTINGS = Settings(
    (32, 16),
    learning_rate=0.003,
    dropout=0.3,
    batch_size=256,
    epochs=8,
    quiet_start=True,
    keep_best=True,
)
TEST_SHARE = 0.2
_MIN_GAMES = 20
_STARTING_MATERIAL = 39


def model_inputs(depth: int = OPENING_PLIES) -> dict[str, Inputs]:
    """Return the input features of each model, treating the first ``depth`` plies as the opening."""
    tags = STANDARD_INPUTS + Inputs({"rating_lead": Numeric()}, {})
    moves = Inputs(
        {"capture_lead": Numeric(), "check_lead": Numeric()},
        {"ply_codes": Embedded(PLY_CODES, 4, depth)},
    )
    material_features = {"material_lead": Numeric(), "material_lost": Numeric()}
    board = Inputs(material_features, {"square_codes": Embedded(NO_BOARD + 1, 2, 64)})
    return {
        "tags": tags,
        "moves": moves,
        "board": board,
        "hybrid": tags + moves + board,
    }


def _white_lead(symbol: str) -> Column:
    """Return White's count of opening plies containing ``symbol`` minus Black's."""
    per_ply_expr = f"transform(opening_plies, (ply, i) -> if(contains(ply, '{symbol}'), if(i % 2 = 0, 1, -1), 0))"
    return expr(f"aggregate({per_ply_expr}, 0, (total, x) -> total + x)")


def _move_columns(depth: int) -> dict[str, Column]:
    hash_expr = (
        f"1 + pmod(hash(translate(opening_plies[i], '+#', '')), {PLY_CODES - 1})"
    )
    codes_expr = f"transform(sequence(0, {depth - 1}), i -> if(i < size(opening_plies), {hash_expr}, 0))"
    return {
        "capture_lead": _white_lead("x"),
        "check_lead": _white_lead("+"),
        "ply_codes": expr(codes_expr),
    }


def _board_columns() -> dict[str, Column]:
    white, black = (
        nvl(material(col("squares"), white=side), lit(_STARTING_MATERIAL))
        for side in (True, False)
    )
    codes_expr = f"transform(split(squares, '', 64), letter -> instr('{SQUARE_LETTERS}', letter) - 1)"
    return {
        "material_lead": white - black,
        "material_lost": 2 * _STARTING_MATERIAL - white - black,
        "square_codes": expr(f"nvl({codes_expr}, array_repeat({NO_BOARD}, 64))"),
    }


def opening_columns(
    pgn_df: DataFrame, columns: Collection[str], depth: int = OPENING_PLIES
) -> DataFrame:
    """Return each game's ``record_id``, PGN hash, result, ratings and the requested feature columns."""
    hashed_df = pgn_df.withColumn("text_hash", xxhash64("pgn"))
    games = with_plies(
        parse_games(hashed_df, keep=["record_id", "text_hash", "pgn"])
    ).selectExpr("* EXCEPT (plies)", f"slice(plies, 1, {depth}) AS opening_plies")
    games = games.withColumns({"rating_lead": rating_gap(), **_move_columns(depth)})
    games = games.withColumn(
        "squares", squares_after(col("opening_plies"), depth)
    ).withColumns(_board_columns())
    return games.select(
        *dict.fromkeys(
            ["record_id", "text_hash", "result", "white_elo", "black_elo", *columns]
        )
    )


def train_and_test(
    pgn_df: DataFrame,
    model_names: Sequence[str],
    settings: Settings = OPENING_SETTINGS,
    depth: int = OPENING_PLIES,
    seed: int = DEFAULT_SEED,
) -> tuple[dict[str, OutcomeModel], DataFrame]:
    """Train the named ``model_inputs`` on the same games and return the models with their train, val and test metrics.

    The test set is split off by PGN hash before any fitting, so duplicates of a test game cannot leak into training.
    ``prior_loss`` is the baseline loss of always predicting the training class priors. ``dropped`` counts the
    records missing a result or a tag required by a selected model; no game is dropped because of its moves.
    """
    if depth < 2:
        raise ValueError("An opening has at least two plies.")
    inputs_by_model = {name: model_inputs(depth)[name] for name in model_names}
    all_inputs = reduce(Inputs.__add__, inputs_by_model.values())
    features_df, row_count = materialize_with_metrics(
        opening_columns(pgn_df, all_inputs.columns, depth), count("*")
    )
    games = features_df.filter(all_inputs.is_clean())
    dropped_count = row_count - games.count()
    is_test = is_sampled(TEST_SHARE, ["text_hash"], seed)

    models, reports = {}, []
    for name, inputs in inputs_by_model.items():
        pipeline = OutcomePipeline(
            settings, inputs, key=["record_id"], seed=seed, fewest_games=_MIN_GAMES
        )
        models[name] = model = pipeline.fit(games.filter(~is_test))
        data = model.run.data
        prior_loss = avg(-ln(get(lit(data.base_rates), col("result")))).alias(
            "prior_loss"
        )
        split = (
            when(is_test, "test")
            .when(data.validation.is_drawn, "val")
            .otherwise("train")
            .alias("split")
        )
        metrics_df = (
            with_predictions(games, model)
            .groupBy(split)
            .agg(*quality_aggregates(), prior_loss)
        )
        metadata_exprs = [
            f"{model.run.kept_epoch.epoch} AS epochs",
            f"{model.network.parameters}L AS parameters",
        ]
        reports.append(
            metrics_df.selectExpr(
                f"'{name}' AS model",
                "*",
                *metadata_exprs,
                f"{dropped_count}L AS dropped",
            )
        )
    return models, reduce(DataFrame.union, reports)
