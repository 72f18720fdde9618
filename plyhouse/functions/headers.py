"""Parse PGN headers. A header consists of a game's leading lines that start with a square bracket."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    try_element_at,
    when,
)

WHITE_SPACE = " \t\r\n"

# Possessive quantifiers keep matching linear and avoid a JVM stack overflow on long input.
_HEADER = r"\A[ \t\r\n]*+((?:\[[^\n]*+\n?)*+)"
_CLOSING_RESULT = r"(?<![^ \t\r\n])(1-0|0-1|1/2-1/2)[ \t\r\n]*+\z"


def tag_column(tag: str) -> str:
    """Return the column name for a tag's raw text, e.g. ``utc_time_tag`` for ``UTCTime``."""
    words = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+", tag)
    return "_".join([*words, "tag"]).lower()


def header_lines(pgn: Column) -> Column:
    """Extract the header with a newline before every line, so tags can be found by a literal search."""
    return concat(lit("\n"), regexp_extract(pgn, _HEADER, 1))


def move_text(pgn: Column) -> Column:
    """Return all text after the header."""
    return regexp_replace(pgn, _HEADER, "")


def strip_moves(pgn: Column) -> Column:
    """Reduce a whitespace-trimmed game to what tag parsing needs: the header and a suffix long enough for a result."""
    header = regexp_extract(pgn, _HEADER, 0)
    truncated = concat(header, lit(" "), right(pgn, lit(len(" 1/2-1/2"))))
    return when(length(truncated) < length(pgn), truncated).otherwise(pgn)


def tag_value(header: Column, tag: str) -> Column:
    """Extract the text between a tag's outermost quotes from ``header_lines``, using its last occurrence."""
    pattern = rf'\n\[{re.escape(tag)}[ \t]++"([^\n]*)"\][ \t\r]*+(?![^\n])'
    return try_element_at(regexp_extract_all(header, lit(pattern), 1), lit(-1))


def resolve_result(result_tag: Column, pgn: Column) -> Column:
    """Return the Result tag, falling back to the result after the moves if the tag is missing or ``*``."""
    closing_result = nullif(regexp_extract(pgn, _CLOSING_RESULT, 1), lit(""))
    return coalesce(nullif(result_tag, lit("*")), closing_result, result_tag)


def is_known(tag: Column) -> Column:
    """Check that a tag is not null, empty or ``?``. PGN uses the latter two for unknown values."""
    return tag.isNotNull() & ~tag.isin("", "?")
