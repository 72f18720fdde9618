"""Jobs that parse, encode, validate and sample PGN records and raw tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plyhouse.features import STANDARD_FEATURES, TERMINATION, WHITE_RATING_DIFF
from plyhouse.operators import parsing, quality, sampling
from plyhouse.runtime import materialize, scratch_folder
from plyhouse.sources.archive import read_table


def pgn_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw values of the six stored tags from each game."""
    tags = [feature.tag for feature in STANDARD_FEATURES]
    return parsing.extract_tags(
        read_table(spark, folder, "pgn_games"), tags, keep=["record_id"]
    )


def games_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode raw tags as the six typed game columns."""
    return parsing.encode_tags(
        read_table(spark, folder, "game_tags"), keep=["record_id"]
    )


def games_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode stored games into human-readable results, opening codes and speeds."""
    return parsing.decode_games(read_table(spark, folder, "games"), keep=["id"])


def custom_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and materialize games with two additional features, and read them back with the termination decoded."""
    features = (*STANDARD_FEATURES, TERMINATION, WHITE_RATING_DIFF)
    games = materialize(
        parsing.parse_games(
            read_table(spark, folder, "pgn_games"), features, keep=["record_id"]
        )
    )
    return games.withColumn(
        "termination_text", TERMINATION.decode(col(TERMINATION.column))
    )


def ingest_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Store complete games, quarantine the rest with their errors, and return each record's validation result."""
    tables = quality.ValidatedLoad(spark, scratch_folder(spark, "validated"))
    tables.load(read_table(spark, folder, "pgn_games"))
    return tables.verdicts()


def tag_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each stored tag per dataset: missing and invalid counts, and the most frequent invalid value."""
    return quality.profile_tags(read_table(spark, folder, "game_tags"))


def sample_games(
    spark: SparkSession,
    folder: str,
    size: int = 1000,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` PGN records."""
    return sampling.sample_exactly(
        read_table(spark, folder, "pgn_games"), size, ["record_id"], seed
    )
