"""Convert between raw tag text and compact codes. Invalid values encode to null instead of raising an error."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lpad,
    nullifzero,
    split,
    substring,
    substring_index,
    translate,
    try_add,
    try_multiply,
    when,
)

BLACK_WINS, DRAW, WHITE_WINS = OUTCOMES = (0, 1, 2)
ECO_CODES = 500

# Time controls are stored as total seconds per player, assuming a game of this many moves.
MOVES_PER_GAME = 40

# Exclusive upper bound of each speed class, in seconds.
SPEED_LIMITS = {"UltraBullet": 30, "Bullet": 180, "Blitz": 600, "Rapid": 1800}
SLOWEST_SPEED = "Classical"
UNKNOWN_SPEED = "Unknown"

_INTEGER = r"\A[ \t\r\n]*+[+-]?[0-9]++[ \t\r\n]*+\z"
_TIME_OF_DAY = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_DATE = r"\A(?!0000)[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z"


@dataclass(frozen=True)
class Vocabulary:
    """A fixed vocabulary that encodes each word as its zero-based index."""

    words: tuple[str, ...]

    def encode(self, text: Column) -> Column:
        """Return the word's code, or null if it is not in the vocabulary."""
        return nullifzero(array_position(lit(list(self.words)), text)) - 1

    def decode(self, code: Column) -> Column:
        """Return the word for a code. Unknown codes are cast to strings so they remain visible."""
        return coalesce(get(lit(list(self.words)), code), as_text(code))


# Values of the Result and Termination tags, in the order of their stored codes.
RESULTS = Vocabulary(("0-1", "1/2-1/2", "1-0"))
TERMINATIONS = Vocabulary(("Normal", "Time forfeit", "Abandoned", "Rules infraction"))


def as_text(value: Column) -> Column:
    """Cast the value to a string. Strings pass through unchanged."""
    return value.cast("string")


def encode_integer(text: Column) -> Column:
    """Parse ASCII digits as a bigint, allowing an optional sign and surrounding whitespace."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def encode_eco(text: Column) -> Column:
    """Encode a case-insensitive ECO opening code (A00 to E99) as an integer from 0 to 499."""
    digits = translate(text, "ABCDEabcde", "0123401234")
    return when(text.rlike(r"\A[A-Ea-e][0-9]{2}\z"), digits.try_cast("int"))


def decode_eco(code: Column) -> Column:
    """Decode an integer from 0 to 499 to an ECO code (A00 to E99). Other values return null."""
    digits = lpad(as_text(code), 3, "0")
    letter = translate(substring(digits, 1, 1), "01234", "ABCDE")
    return when(code.between(0, ECO_CODES - 1), concat(letter, substring(digits, 2, 2)))


def increment_seconds(time_control: Column) -> Column:
    """Extract the per-move increment in seconds: 2 for ``180+2``, 0 for ``300`` and null for ``600+``."""
    return encode_integer(coalesce(get(split(time_control, r"\+", 3), 1), lit("0")))


def encode_time_control(text: Column) -> Column:
    """Convert ``base+increment`` to total seconds per player for a typical game."""
    base = encode_integer(substring_index(text, "+", 1))
    return try_add(base, try_multiply(increment_seconds(text), lit(MOVES_PER_GAME)))


def speed(seconds: Column) -> Column:
    """Return the speed class of an encoded time control."""
    label = when(seconds.isNull(), UNKNOWN_SPEED)
    for name, limit in SPEED_LIMITS.items():
        label = label.when(seconds < limit, name)
    return label.otherwise(SLOWEST_SPEED)


def encode_hour(time: Column) -> Column:
    """Extract the hour from a valid time in strict HH:MM:SS format."""
    return when(time.rlike(_TIME_OF_DAY), substring(time, 1, 2).try_cast("int"))


def encode_timestamp(date: Column, time: Column) -> Column:
    """Parse ``YYYY.MM.DD`` and ``HH:MM:SS`` into a ``timestamp_ntz``, or null if either is invalid."""
    text = concat_ws(" ", translate(date, ".", "-"), time)
    return when(
        date.rlike(_DATE) & time.rlike(_TIME_OF_DAY), text.try_cast("timestamp_ntz")
    )
