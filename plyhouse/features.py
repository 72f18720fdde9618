"""Feature definitions for the stored game columns.

Each ``Feature`` defines a column's source PGN tag, how it is stored and displayed, and its role in
the outcome model. Parsing, the games table schema, decoding and the network's inputs are all derived
from the feature list passed to a job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from plyhouse.functions import codecs


@dataclass(frozen=True)
class Numeric:
    """Model role for a standardized numeric input. If ``log1p`` is set, ln(1 + x) is applied first."""

    log1p: bool = False


@dataclass(frozen=True)
class Embedded:
    """Model role for a categorical code from 0 to ``rows - 1``, mapped to an embedding of size ``width``.

    If ``slots`` is greater than 1, the column is an array of that many codes sharing one embedding table.
    """

    rows: int
    width: int
    slots: int = 1


@dataclass(frozen=True)
class Feature:
    """Definition of a stored column. ``shown_as`` aliases the decoded column when decoding changes its meaning."""

    column: str
    tag: str
    dtype: str
    encode: Callable[[Column], Column] = codecs.as_text
    decode: Callable[[Column], Column] = codecs.as_text
    role: Numeric | Embedded | None = None
    shown_as: str | None = None


Features = Sequence[Feature]


def stored_columns(features: Features) -> str:
    """Return the DDL schema fragment for the given features."""
    return ", ".join(f"`{feature.column}` {feature.dtype}" for feature in features)


RESULT = Feature(
    "result", "Result", "smallint", codecs.RESULTS.encode, codecs.RESULTS.decode
)
WHITE_ELO = Feature(
    "white_elo", "WhiteElo", "smallint", codecs.encode_integer, role=Numeric()
)
BLACK_ELO = Feature(
    "black_elo", "BlackElo", "smallint", codecs.encode_integer, role=Numeric()
)
ECO = Feature(
    "eco",
    "ECO",
    "smallint",
    codecs.encode_eco,
    codecs.decode_eco,
    Embedded(codecs.ECO_CODES, 8),
)
OPENING = Feature("opening", "Opening", "string")
TIME_CONTROL = Feature(
    "time_control",
    "TimeControl",
    "smallint",
    codecs.encode_time_control,
    codecs.speed,
    Numeric(log1p=True),
    "speed",
)

STANDARD_FEATURES = (RESULT, WHITE_ELO, BLACK_ELO, ECO, OPENING, TIME_CONTROL)

# Optional features that can be appended to STANDARD_FEATURES.
TERMINATION = Feature(
    "termination",
    "Termination",
    "smallint",
    codecs.TERMINATIONS.encode,
    codecs.TERMINATIONS.decode,
)
WHITE_RATING_DIFF = Feature(
    "white_rating_diff", "WhiteRatingDiff", "smallint", codecs.encode_integer
)
UTC_HOUR = Feature(
    "utc_hour", "UTCTime", "smallint", codecs.encode_hour, role=Embedded(24, 4)
)
