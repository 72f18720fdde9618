"""Extract raw tags from PGN text, encode them as stored columns and decode those into readable values.

All operations are row-wise projections with no shuffle. The larger expressions are cached because building
one takes hundreds of JVM calls, which a streaming query would otherwise repeat for every micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline_outer, struct

from plyhouse.features import RESULT, STANDARD_FEATURES, Feature, Features
from plyhouse.functions import headers, moves


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive expressions while blocking predicate pushdown from downstream filters.

    Spark pushes a filter through a projection by inlining the projected expressions, which would parse
    each text several times. Wrapping them in a generator prevents this.
    """
    return df.select(struct(*columns).alias("row")).select(inline_outer(array("row")))


@cache
def _extract_tag(tag: str) -> Column:
    value = headers.tag_value(col("header"), tag)
    if tag == RESULT.tag:
        value = headers.resolve_result(value, col("pgn"))
    return value.alias(headers.tag_column(tag))


def extract_tags(
    raw_games: DataFrame, tags: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Extract one ``<tag>_tag`` column per tag from ``pgn``, passing through the ``keep`` columns."""
    return raw_games.withColumn("header", headers.header_lines(col("pgn"))).select(
        *keep, *map(_extract_tag, dict.fromkeys(tags))
    )


@cache
def encoded(feature: Feature) -> Column:
    """Encode a feature's tag column as its stored value, or null if it cannot be cast to the declared type."""
    return (
        feature.encode(col(headers.tag_column(feature.tag)))
        .try_cast(feature.dtype)
        .alias(feature.column)
    )


def encode_tags(
    raw_tags: DataFrame,
    features: Features = STANDARD_FEATURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode raw tag columns as stored feature columns, passing through the ``keep`` columns."""
    return raw_tags.select(*keep, *map(encoded, features))


def parse_games(
    raw_games: DataFrame,
    features: Features = STANDARD_FEATURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse PGN text into stored feature columns, passing through ``keep``. Unparseable text yields null features."""
    return encode_tags(
        extract_tags(raw_games, (feature.tag for feature in features), keep),
        features,
        keep,
    )


def decode_games(
    games: DataFrame, features: Features = STANDARD_FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each feature into a human-readable value, passing through the ``keep`` columns."""
    decoded_columns = (
        feature.decode(col(feature.column)).alias(feature.shown_as or feature.column)
        for feature in features
    )
    return games.select(*keep, *decoded_columns)


@cache
def _main_line() -> Column:
    return moves.main_line(col("move_text"))


def with_plies(raw_games: DataFrame, notes: bool = False) -> DataFrame:
    """Replace ``pgn`` with a ``plies`` array of the game's main line, including annotations if ``notes`` is set."""
    plies = moves.annotated_plies(_main_line()) if notes else moves.plies(_main_line())
    other_columns = [name for name in raw_games.columns if name != "pgn"]
    return select_with_pushdown_barrier(
        raw_games.withColumn("move_text", headers.move_text(col("pgn"))),
        *other_columns,
        plies.alias("plies"),
    )
