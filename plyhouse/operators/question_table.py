"""Answer a batch of questions about the store in a single pass over its games.

Each question's measure and filters are parsed into columns. Games are aggregated into a summary cube and joined to
the distinct filter sets, so the work grows with the number of filter sets rather than with repeated questions.
Question text is never interpolated into SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    lit,
    lower,
    nvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    right,
    row_number,
    size,
    struct,
    to_json,
    try_element_at,
    when,
    zeroifnull,
)

from plyhouse.functions import codecs, measures
from plyhouse.operators.phrases import STOP_WORDS, RATING_RANGE
from plyhouse.runtime import materialize, materialize_with_metrics

_COUNT = "(?:how many|number of|count the)"

# Regex for each column. Patterns are applied in order, and each removes its first match from the question.
_PHRASE_PATTERNS = {
    "ratings": RATING_RANGE,
    "years": r"\b(?:(?:between|from) (?:19|20)\d\d (?:and|to) (?:19|20)\d\d|(?:in|of) \d{4})\b",
    "speed": rf"\b(?:{'|'.join([*codecs.SPEED_LIMITS, codecs.SLOWEST_SPEED]).lower()})\b",
    "code": r"\b(?:code )?[a-e]\d\d\b",
    "top": r"\b(?:top \d{1,9}|the \d{1,9}(?= (?:most|best)\b))\b",
    "side": r"\b(?:white|black)\b(?:['’]s\b)?",
}
_MEASURES = {
    "most_successful": "(?:most successful|best) openings",
    "most_played": "most (?:played|popular|common) openings",
    "openings": f"{_COUNT} (?:different |distinct )?openings",
    "games": f"{_COUNT} games",
    "mean_rating": "(?:average|mean) (?:rating|elo)",
    "draw_rate": "draw rate|drawn|draws?",
    "win_rate": "win rate|wins?|won",
}
_RANKINGS = ("most_successful", "most_played")
_PER_SIDE_MEASURES = ("most_successful", "mean_rating", "win_rate")

_FILTERS = [
    "wanted_speed",
    "wanted_eco",
    "lowest_elo",
    "highest_elo",
    "first_year",
    "last_year",
]
_ANY_SPEED, _ANY_CODE = "any", -1 << 16

_TOTALS = {
    "games": "count(*)",
    "white_wins": "count_if(result = 2)",
    "black_wins": "count_if(result = 0)",
    "draws": "count_if(result = 1)",
    **{
        f"{side}_{agg}": f"{agg}({side}_elo)"
        for side in ("white", "black")
        for agg in ("sum", "count")
    },
}


def parse_questions(questions: DataFrame) -> DataFrame:
    """Return ``question_id`` and ``question`` with a ``refusal`` or the ``measure``, ``side``, ``top`` and filters.

    Any unrecognised token rejects the question, so a condition is never silently ignored.
    """
    patterns = _PHRASE_PATTERNS | {"asked": rf"\b(?:{'|'.join(_MEASURES.values())})\b"}
    df = questions.select(
        "question_id", "question", lower(nvl("question", lit(""))).alias("rest")
    )
    for name, regex in patterns.items():
        text = regexp_replace("rest", r"\s+", " ")
        matched = regexp_substr(text, lit(regex))
        rest = regexp_replace(text, rf"(?s)\A(.*?)(?:{regex})", "$1 ")
        df = df.withColumns({name: matched, "rest": rest})

    measure = coalesce(
        *(
            when(col("asked").rlike(rf"\A(?:{regex})\z"), key)
            for key, regex in _MEASURES.items()
        )
    )
    unknown_tokens = array_except(
        regexp_extract_all("rest", lit(r"\w+|[^\s.,?!]"), 0), lit(STOP_WORDS)
    )
    df = df.withColumns({"measure": measure, "unknown": unknown_tokens})
    rejection_reason = (
        when(size("unknown") > 0, concat_ws(" ", lit("Not understood:"), "unknown"))
        .when(
            col("measure").isNull(), "Ask for games, openings, wins, draws or ratings."
        )
        .when(
            col("side").isNotNull() & ~col("measure").isin(*_PER_SIDE_MEASURES),
            "This has no figure for one colour.",
        )
        .when(
            col("side").isNull() & (col("measure") == "mean_rating"),
            "Say whose rating is meant.",
        )
        .when(
            col("top").isNotNull() & ~col("measure").isin(*_RANKINGS),
            "Only a ranking has a length.",
        )
    )
    return df.withColumn("refusal", rejection_reason).select(
        "question_id",
        "question",
        "refusal",
        expr("if(refusal IS NULL, measure, NULL) AS measure"),
        expr("nvl(left(side, 5), 'white') AS side"),
        _extract_number("top", 1).alias("top"),
        nvl("speed", lit(_ANY_SPEED)).alias("wanted_speed"),
        nvl(codecs.encode_eco(right("code", lit(3))), lit(_ANY_CODE)).alias(
            "wanted_eco"
        ),
        _extract_number("ratings", 1).alias("lowest_elo"),
        _extract_number("ratings", -1).alias("highest_elo"),
        _extract_number("years", 1).alias("first_year"),
        _extract_number("years", -1).alias("last_year"),
    )


def answer_questions(
    games: DataFrame, datasets: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return each question's ``refusal``, or its ``measure``, matching ``games`` count and ``value``.

    A ranking has one row per ``opening`` with its ``place``, or one row with both null if no games match. The most
    successful openings are ranked by the Wilson lower bound of the win rate, for White unless Black is specified.
    A rating range applies to both players, and the year comes from the monthly dataset's name.
    """
    parsed = parse_questions(questions).withColumn(
        "selection", to_json(struct(*_FILTERS))
    )
    # A rating in a question has at most four digits, which bounds the size of both collected sets.
    parsed, lows, highs = materialize_with_metrics(
        parsed, collect_set("lowest_elo"), collect_set("highest_elo")
    )
    filters = materialize(
        parsed.filter("refusal IS NULL").select("selection", *_FILTERS).distinct()
    )
    join_sql = """speed = wanted_speed AND eco = wanted_eco
        AND (first_year IS NULL OR year BETWEEN first_year AND last_year)
        AND (lowest_elo IS NULL OR weaker >= lowest_elo AND stronger <= highest_elo)"""
    matched = _build_summary_cube(
        games, datasets, math.gcd(*lows, *highs) or 1 << 15
    ).join(filters, expr(join_sql))
    by_opening = materialize(_aggregate_totals(matched, "selection", "opening"))

    is_ranking = nvl(col("measure").isin(*_RANKINGS), lit(False))
    answers = _figures(parsed.filter(~is_ranking), by_opening), _rankings(
        parsed.filter(is_ranking), by_opening
    )
    columns = [
        "question_id",
        "question",
        "refusal",
        "measure",
        "place",
        "opening",
        "games",
        "value",
    ]
    return answers[0].unionByName(answers[1], allowMissingColumns=True).select(columns)


def _extract_number(column: str, position: int) -> Column:
    return try_element_at(
        regexp_extract_all(column, lit(r"\d+"), 0), lit(position)
    ).cast("int")


def _aggregate_totals(df: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
    agg_exprs = {name: f"sum({name})" for name in _TOTALS} | extra_aggs
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def _build_summary_cube(games: DataFrame, datasets: DataFrame, step: int) -> DataFrame:
    """Aggregate ``_TOTALS`` by every filter dimension, replicating each row for the speed and ECO wildcards.

    Every requested bound is a multiple of ``step``, so rounding the ratings outwards does not affect the results.
    """
    has_ratings = "white_elo IS NOT NULL AND black_elo IS NOT NULL"
    totals_df = games.groupBy(
        "dataset_id",
        "opening",
        "eco",
        lower(codecs.speed(col("time_control"))).alias("speed"),
        expr(
            f"if({has_ratings}, {step} * floor(least(white_elo, black_elo) / {step}), NULL) AS weaker"
        ),
        expr(
            f"if({has_ratings}, {step} * ceil(greatest(white_elo, black_elo) / {step}), NULL) AS stronger"
        ),
    ).agg(*(expr(f"{sql} AS {name}") for name, sql in _TOTALS.items()))
    year = regexp_extract("name", r"([0-9]{4})-[0-9]{2}\z", 1).try_cast("int")
    return (
        totals_df.join(
            datasets.select(col("id").alias("dataset_id"), year.alias("year")),
            "dataset_id",
            "left",
        )
        .withColumn("speed", explode(array("speed", lit(_ANY_SPEED))))
        .withColumn("eco", explode(array("eco", lit(_ANY_CODE))))
    )


def _figures(questions: DataFrame, by_opening: DataFrame) -> DataFrame:
    value_sql = """CASE measure WHEN 'games' THEN nvl(games, 0) WHEN 'openings' THEN nvl(openings, 0)
        WHEN 'mean_rating' THEN if(side = 'white', white_sum / white_count, black_sum / black_count)
        WHEN 'win_rate' THEN if(side = 'white', white_wins, black_wins) / games
        WHEN 'draw_rate' THEN draws / games END"""
    df = questions.join(
        _aggregate_totals(by_opening, "selection", openings="count(opening)"),
        "selection",
        "left",
    )
    return df.withColumns(
        {
            "value": expr(value_sql),
            "games": expr("if(refusal IS NULL, nvl(games, 0), NULL)"),
        }
    )


def _rankings(questions: DataFrame, by_opening: DataFrame) -> DataFrame:
    games = col("games")
    wins = expr("if(side = 'white', white_wins, black_wins)")
    rank_by_wins = col("measure") == "most_successful"
    # Rounding makes all openings without a win tie at zero.
    score = when(rank_by_wins, F.round(measures.wilson_lower_bound(wins, games), 12))
    rank = row_number().over(
        Window.partitionBy("question_id").orderBy(score.desc(), games.desc(), "opening")
    )
    result_cols = {
        "place": when(games.isNotNull(), rank),
        "games": zeroifnull(games),
        "value": when(rank_by_wins, wins / games).otherwise(games),
    }
    ranked_df = questions.join(
        by_opening.filter("opening IS NOT NULL"), "selection", "left"
    ).withColumns(result_cols)
    return ranked_df.filter("nvl(place <= top, true)")
