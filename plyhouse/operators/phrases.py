"""Translate common natural-language questions about games into SQL by phrase matching.

A question specifies a measure, an optional group-by dimension and any number of filters. Unrecognized words
or symbols raise an error, so a filter is never silently ignored. Numbers are treated as ratings only when
next to "rated", "rating" or "Elo". Years refer to the year of the monthly dataset.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from plyhouse.errors import QuestionError
from plyhouse.functions.codecs import (
    BLACK_WINS,
    SLOWEST_SPEED,
    SPEED_LIMITS,
    UNKNOWN_SPEED,
    WHITE_WINS,
)
from plyhouse.functions.measures import Z_95

_SPEED_NAMES = {name.lower(): name for name in (*SPEED_LIMITS, SLOWEST_SPEED)}
_SPEED = "CASE {} WHEN time_control IS NULL THEN '{}' ELSE '{}' END".format(
    " ".join(
        f"WHEN time_control < {limit} THEN '{name}'"
        for name, limit in SPEED_LIMITS.items()
    ),
    UNKNOWN_SPEED,
    SLOWEST_SPEED,
)
_ECO = (
    "if(eco BETWEEN 0 AND 499, char(65 + eco div 100) || lpad(eco % 100, 2, '0'), NULL)"
)
_MONTH = "nullif(regexp_extract(name, '[0-9]{4}-[0-9]{2}$', 0), '')"

_COMPARISONS = {"in": "=", "of": "=", "since": ">=", "before": "<"}
_COMPARISONS |= {"above": ">", "over": ">", "below": "<", "under": "<"}


def _quote_literal(text: str) -> str:
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def _both_ratings_predicate(comparison: str) -> str:
    return f"white_elo {comparison} AND black_elo {comparison}"


def _rating_pattern(number_pattern: str) -> str:
    """Build a regex for numbers preceded by "rated" or "rating", or followed by "Elo"."""
    context_pattern = r"(?:(?:players )?(?:rated|ratings?) |(?=(?:[a-z]+ )?\d+(?: ?(?:[-–]|to|and) ?\d+)? elo\b))"
    return rf"\b{context_pattern}{number_pattern}\b(?: elo\b)?(?: players\b)?"


RATING_RANGE = _rating_pattern(
    r"(?:between |from )?(\d{1,4}) ?(?:[-–]|to|and) ?(\d{1,4})"
)

# Maps phrase patterns to SQL predicate builders. Patterns are matched in order.
_CONDITIONS = {
    r'"([^"]+)"': lambda name: f"contains(opening, {_quote_literal(name)})",
    RATING_RANGE: lambda low, high: _both_ratings_predicate(
        f"BETWEEN {low} AND {high}"
    ),
    _rating_pattern(r"(above|over|below|under) (\d{1,4})"): lambda word, limit: (
        _both_ratings_predicate(f"{_COMPARISONS[word.lower()]} {limit}")
    ),
    r"\b(?:between|from) ((?:19|20)\d\d) (?:and|to) ((?:19|20)\d\d)\b": lambda start_year, end_year: (
        f"left({_MONTH}, 4) BETWEEN '{start_year}' AND '{end_year}'"
    ),
    r"\b(in|of|since|before) (\d{4}-\d\d|\d{4})\b": lambda word, period: (
        f"left({_MONTH}, {len(period)}) {_COMPARISONS[word.lower()]} '{period}'"
    ),
    rf"\b({'|'.join(_SPEED_NAMES)})\b": lambda name: f"{_SPEED} = '{_SPEED_NAMES[name.lower()]}'",
    r"\b(?:(?:opening |eco )?code |eco )?([A-E])(\d\d)\b": lambda letter, number: (
        f"eco = {'ABCDE'.index(letter.upper()) * 100 + int(number)}"
    ),
}
_DIMENSIONS = {
    r"\b(?:opening |eco )?codes?\b|\beco\b": ("code", _ECO),
    r"\b(?:opening )?famil(?:y|ies)\b": (
        "family",
        "trim(substring_index(opening, ':', 1))",
    ),
    r"\bopenings?\b": ("opening", "opening"),
    r"\bspeeds?\b|\btime controls?\b": ("speed", _SPEED),
    r"\bmonths?\b": ("month", _MONTH),
    r"\bdatasets?\b": ("dataset", "datasets.name"),
}
_COUNT_PATTERN = r"\b(?:how many|number of|count the) "
# Maps phrase patterns to the measure column and, for rankings, the sort direction.
_MEASURES = {
    r"\b(?:most successful|best|highest win rate)\b": ("win_rate", "DESC"),
    r"\b(?:least successful|worst|lowest win rate)\b": ("win_rate", "ASC"),
    r"\b(?:most drawn|most drawish|most draws|highest draw rate)\b": (
        "draw_rate",
        "DESC",
    ),
    r"\b(?:most (?:played|popular|common|games)|busiest)\b": ("games", "DESC"),
    r"\b(?:least (?:played|popular|common)|rarest)\b": ("games", "ASC"),
    r"\b(?:average|mean) (?:rating|elo)\b": ("mean_rating", None),
    r"\b(?:draw rates?|drawn|draws?)\b": ("draw_rate", None),
    r"\b(?:win rates?|wins?|won)\b": ("win_rate", None),
    rf"{_COUNT_PATTERN}games\b": ("games", None),
}

# Words that can be ignored without changing a question's meaning.
STOP_WORDS = """a all among an are as at by did do does each end ended for game games has have how in is list many me
    number of often per played share show the there was were what which with""".split()


@dataclass(frozen=True)
class _QuerySpec:
    """A parsed question. ``breakdown`` and ``counted`` are (alias, SQL) pairs; setting ``direction`` ranks the results."""

    measure: str
    conditions: list[str]
    counted: tuple[str, str] | None
    breakdown: tuple[str, str] | None
    direction: str | None
    top: int | None
    fewest_games: int | None
    side: str | None

    def to_sql(self) -> str:
        """Build the SQL query for this spec."""
        columns = ["count(*) AS games", *self._figures()]
        conditions = list(self.conditions)
        if self.breakdown:
            alias, expression = self.breakdown
            columns.insert(
                0, alias if expression == alias else f"{expression} AS {alias}"
            )
            conditions.append(f"{expression} IS NOT NULL")
        needs_datasets = any(
            _MONTH in part or "datasets.name" in part
            for part in (*columns, *conditions)
        )
        clauses = [
            f"SELECT {', '.join(columns)}",
            (
                "FROM games JOIN datasets ON dataset_id = datasets.id"
                if needs_datasets
                else "FROM games"
            ),
            conditions and f"WHERE {' AND '.join(conditions)}",
            self.breakdown and "GROUP BY 1",
            self.fewest_games and f"HAVING count(*) >= {self.fewest_games}",
            self.breakdown and f"ORDER BY {self._ranking() if self.direction else 1}",
            self.top is not None and f"LIMIT {self.top}",
        ]
        return "\n".join(filter(None, clauses))

    def _figures(self) -> list[str]:
        if self.counted:
            return [f"count(DISTINCT {self.counted[1]}) AS {self.measure}"]
        is_win = f"result <=> {BLACK_WINS if self.side == 'black' else WHITE_WINS}"
        rating = f"{self.side}_elo" if self.side else "(int(white_elo) + black_elo) / 2"
        return {
            "games": [],
            "win_rate": [
                f"count_if({is_win}) AS wins",
                f"avg(int({is_win})) AS win_rate",
            ],
            "draw_rate": [
                "count_if(result = 1) AS draws",
                "avg(int(result <=> 1)) AS draw_rate",
            ],
            "mean_rating": [f"avg({rating}) AS mean_rating"],
        }[self.measure]

    def _ranking(self) -> str:
        """Build the sort keys. Without a minimum game count, rates rank by Wilson bound to penalize small samples."""
        sort_key = self.measure
        if sort_key.endswith("_rate") and not self.fewest_games:
            margin = f"{Z_95} * sqrt(games * {sort_key} * (1 - {sort_key}) + {Z_95**2 / 4:g})"
            sign = "-" if self.direction == "DESC" else "+"
            sort_key = f"round((games * {sort_key} + {Z_95**2 / 2:g} {sign} {margin}) / (games + {Z_95**2:g}), 12)"
        return f"{sort_key} {self.direction}, games DESC, 1"


def phrase_translator(question: str) -> str:
    """Translate a question such as "top 5 best openings for Black in rapid since 2023" into SQL.

    Rankings return all rows unless the question sets a limit, and use White's perspective unless it specifies Black.
    """
    remaining = question

    def consume(pattern: str) -> re.Match | None:
        nonlocal remaining
        remaining = " ".join(remaining.split())
        if match := re.search(pattern, remaining, re.IGNORECASE | re.ASCII):
            remaining = f"{remaining[: match.start()]} {remaining[match.end() :]}"
        return match

    def consume_first(patterns: dict, prefix: str = ""):
        return next(
            (
                value
                for pattern, value in patterns.items()
                if consume(f"{prefix}(?:{pattern})")
            ),
            None,
        )

    conditions = [
        to_sql(*match.groups())
        for pattern, to_sql in _CONDITIONS.items()
        if (match := consume(pattern))
    ]
    min_games_match, limit_match = consume(r"\bat least (\d+) games\b"), consume(
        r"\b(?:top |the (?=\d+ (?:most|least|best|worst)\b))(\d+)\b"
    )
    side_match = consume(r"\b(white|black)\b(?:['’]s\b)?")
    distinct_dimension = consume_first(
        _DIMENSIONS, prefix=f"{_COUNT_PATTERN}(?:different |distinct )?"
    )
    measure, direction = (
        (f"{distinct_dimension[0]}_count", None)
        if distinct_dimension
        else consume_first(_MEASURES) or (None, None)
    )
    group_dimension = consume_first(_DIMENSIONS)
    if side_match and measure not in ("win_rate", "mean_rating"):
        remaining += f" {side_match[1]}"
    if unknown_tokens := [
        token
        for token in re.findall(r"\w+|[^\s.,?!]", remaining)
        if token.lower() not in STOP_WORDS
    ]:
        raise QuestionError(
            f"Not understood in {question!r}: {' '.join(unknown_tokens)}"
        )
    if measure is None or ((direction or limit_match) and not group_dimension):
        raise QuestionError(
            f"{question!r} should ask for games, wins, draws or ratings, and say what to rank."
        )
    return _QuerySpec(
        measure,
        conditions,
        distinct_dimension,
        group_dimension,
        direction=direction or (limit_match and "DESC"),
        top=limit_match and int(limit_match[1]),
        fewest_games=min_games_match and int(min_games_match[1]),
        side=side_match and side_match[1].lower(),
    ).to_sql()
