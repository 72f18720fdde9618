"""Parse plies and their engine and clock annotations from a game's move text.

A ply is one side's move. Only its notation is checked here; ``operators.boards`` checks legality.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    substring,
    substring_index,
    translate,
    try_add,
    try_multiply,
    when,
)

# Few plies specify their origin square, so matching it lazily avoids most backtracking.
_NOTATION = r"(?:[KQRBN]?[a-h]??[1-8]??x?[a-h][1-8](?:=[QRBN])?|O-O(?:-O)?)[+#]?"
_COMMENT = r"\{[^}]*+\}?"
_WORD_CHARACTER = r"[^ \t\r\n{]"

# Words and comments are consumed whole, so a ply never matches inside one. Group 1 captures a ply with
# its annotations and group 2 only its notation; both are empty for other tokens.
_TOKEN = (
    rf"(?:[0-9]++\.++ ?)?(({_NOTATION})[!?]*+(?!{_WORD_CHARACTER})[ \t\r\n]*+(?:{_COMMENT})?) ?"
    rf"|{_COMMENT}|{_WORD_CHARACTER}++"
)
_PARENTHESIS_OR_RUN = rf"[()]|(?:{_COMMENT}|[^{{()]++)++"

EVALUATION_MARK = "[%eval "
CLOCK_MARK = "[%clk "
_EVALUATION = r"\[%eval (#[+-]?[0-9]++|[+-]?[0-9]++(?:\.[0-9]++)?)\]"
_CLOCK = r"\[%clk ([0-9]++:[0-9]{2}:[0-9]{2})\]"


def main_line(moves: Column) -> Column:
    """Replace each variation in the move text with ``()``, handling nested and unclosed variations.

    A regex cannot match arbitrary nesting, so text containing a parenthesis is scanned with a depth counter.
    """

    def merge_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"]
        output = acc["kept"]
        is_open = token == "("
        new_depth = (
            when(is_open, depth + 1)
            .when((token == ")") & (depth > 0), depth - 1)
            .otherwise(depth)
        )
        new_output = when(depth > 0, output).otherwise(
            concat(output, when(is_open, " () ").otherwise(token))
        )
        return struct(new_depth.alias("depth"), new_output.alias("kept"))

    tokens = regexp_extract_all(moves, lit(_PARENTHESIS_OR_RUN), 0)
    final_state = aggregate(
        tokens, expr("named_struct('depth', 0, 'kept', '')"), merge_token
    )
    return when(moves.contains("("), final_state["kept"]).otherwise(
        coalesce(moves, lit(""))
    )


def plies(line: Column) -> Column:
    """Extract the plies of a ``main_line`` in order, without move numbers or ``!`` and ``?`` suffixes."""
    return array_remove(regexp_extract_all(line, lit(_TOKEN), 2), "")


def annotated_plies(line: Column) -> Column:
    """Extract plies as in ``plies``, keeping each ply's suffixes and the comment directly after it."""
    return array_remove(regexp_extract_all(line, lit(_TOKEN), 1), "")


def notation(noted_ply: Column) -> Column:
    """Extract the move notation from an element of ``annotated_plies``."""
    return regexp_extract(noted_ply, r"\A[^ \t\r\n{!?]++", 0)


def opening_line(all_plies: Column, depth: int) -> Column:
    """Join the first ``depth`` plies with spaces, removing check and mate symbols."""
    return translate(array_join(F.slice(all_plies, 1, depth), " "), "+#", "")


def evaluation(noted_ply: Column) -> Column:
    """Extract the annotation's first raw engine score (``-0.35`` or ``#-4``), or an empty string if absent."""
    return regexp_extract(noted_ply, _EVALUATION, 1)


def centipawns(score: Column) -> Column:
    """Convert an ``evaluation`` to centipawns, rounding half away from zero. Mate scores return null."""
    return when(
        (score != "") & ~score.startswith("#"),
        (score.try_cast("decimal(18,2)") * 100).try_cast("int"),
    )


def mate_in(score: Column) -> Column:
    """Extract the signed number of moves to mate from an ``evaluation``. Scores in pawns return null."""
    return when(score.startswith("#"), substr(score, lit(2)).try_cast("int"))


def clock_reading(noted_ply: Column) -> Column:
    """Extract the annotation's first raw clock value (``0:02:41``), or an empty string if absent."""
    return regexp_extract(noted_ply, _CLOCK, 1)


def clock_seconds(reading: Column) -> Column:
    """Convert a ``clock_reading`` to seconds."""
    hours = substring_index(reading, ":", 1).try_cast("bigint")
    seconds = substring(reading, -5, 2).try_cast("int") * 60 + substring(
        reading, -2, 2
    ).try_cast("int")
    return when(reading != "", try_add(try_multiply(hours, lit(3600)), seconds))
