"""In-game outcome probabilities, learned from engine evaluations and final results.

All plies of a game share its ratings and result, so a high-capacity model would overfit by memorising games. This
model is a multinomial logistic regression on a few bounded features, fitted and applied entirely in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from plyhouse.features import BLACK_ELO, RESULT, WHITE_ELO
from plyhouse.functions.codecs import OUTCOMES
from plyhouse.ml.scoring import PROBABILITY_COLUMNS
from plyhouse.operators.moves import extract_evaluations

# Each expression may reference earlier ones. A forced mate is treated as the maximum advantage.
FEATURE_EXPRESSIONS = {
    "mate": "nvl(signum(mate_in), 0)",
    "edge": "nvl(tanh(centipawns / 150), mate)",
    "advantage": "nvl(tanh(centipawns / 600), mate)",
    "progress": "ply / (ply + 40)",
    "lead": "tanh((int(white_elo) - black_elo) / 400)",
    "level": "tanh((int(white_elo) + black_elo - 3200) / 1600)",
    "imbalance": "abs(advantage)",
    "late_advantage": "advantage * progress",
    "late_imbalance": "imbalance * progress",
    "late_lead": "lead * progress",
    "skilled_advantage": "advantage * level",
}


def evaluated_plies(texts_df: DataFrame) -> DataFrame:
    """Return per-ply evaluations with the result, ratings and ``dataset``, dropping games missing a result or rating."""
    features = (RESULT, WHITE_ELO, BLACK_ELO)
    return extract_evaluations(texts_df, features, keep=["dataset"]).dropna(
        subset=[feature.column for feature in features]
    )


def fit_outcome_probabilities(
    plies_df: DataFrame, l2_penalty: float = 2.0
) -> PipelineModel:
    """Fit the model on non-empty ``evaluated_plies`` output. Results absent from the data still get a probability.

    ``l2_penalty`` is divided by the number of games, not plies, so regularisation weakens as games are added.
    """
    l2_penalty /= plies_df.select(count_distinct("record_id")).first()[0]
    select_list = ", ".join(
        f"{sql} AS {name}" for name, sql in FEATURE_EXPRESSIONS.items()
    )
    sql_stage = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    regression = LogisticRegression(
        family="multinomial", labelCol="result", regParam=l2_penalty, tol=1e-5
    )
    pipeline = Pipeline(
        stages=[
            sql_stage,
            VectorAssembler(inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"),
            regression,
        ]
    )
    return pipeline.fit(
        plies_df.withMetadata(
            "result", {"ml_attr": {"type": "nominal", "num_vals": len(OUTCOMES)}}
        )
    )


def with_outcome_probabilities(plies_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the three outcome probabilities to rows with ``ply, centipawns, mate_in, white_elo, black_elo``."""
    scored_df = model.transform(plies_df).withColumn(
        "probability", vector_to_array("probability")
    )
    probability_cols = (
        col("probability")[result].alias(name)
        for result, name in enumerate(PROBABILITY_COLUMNS)
    )
    return scored_df.select(*plies_df.columns, *probability_cols)
