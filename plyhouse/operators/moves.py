"""Move analytics: per-game features, engine evaluations, clock usage and popular opening lines.

A game's plies stay in one array until neighbouring plies have been compared, which avoids ply-level windows
and shuffles. ``raw_games`` holds each game's text in the ``pgn`` column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    desc,
    expr,
    size,
    split,
    transform,
)

from plyhouse.features import BLACK_ELO, RESULT, TIME_CONTROL, WHITE_ELO, Features
from plyhouse.functions import codecs, measures, moves
from plyhouse.operators.parsing import (
    encoded,
    extract_tags,
    parse_games,
    select_with_pushdown_barrier,
    with_plies,
)


def extract_move_features(raw_games: DataFrame) -> DataFrame:
    """Return each game's ply, capture, check and promotion counts, plus castling and checkmate flags."""
    games = with_plies(raw_games.select("record_id", "pgn")).withColumn(
        "joined", array_join("plies", "")
    )
    return games.selectExpr(
        "record_id",
        "size(plies) AS plies",
        "regexp_count(joined, 'x') AS captures",
        "regexp_count(joined, '[+#]') AS checks",
        "regexp_count(joined, '=') AS promotions",
        "size(filter(plies, (ply, i) -> startswith(ply, 'O') AND i % 2 = 0)) > 0 AS white_castled",
        "size(filter(plies, (ply, i) -> startswith(ply, 'O') AND i % 2 = 1)) > 0 AS black_castled",
        "endswith(joined, '#') AS mate",
    )


def extract_evaluations(
    raw_games: DataFrame, features: Features = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per engine-evaluated ply, scored in centipawns or moves to mate. Positive scores favour White.

    Each row includes the game's ``record_id``, ``keep`` columns and ``features``.
    """
    analysed_games = raw_games.filter(col("pgn").contains(moves.EVALUATION_MARK))
    games = with_plies(
        parse_games(analysed_games, features, ["record_id", *keep, "pgn"]), notes=True
    )
    plies = games.selectExpr("* EXCEPT (plies)", "posexplode(plies) AS (index, noted)")
    scored_plies = select_with_pushdown_barrier(
        plies, *plies.columns, moves.evaluation(col("noted")).alias("score")
    )
    return scored_plies.filter("score <> ''").select(
        *games.columns[:-1],
        expr("index + 1 AS ply"),
        moves.notation(col("noted")).alias("move"),
        moves.centipawns(col("score")).alias("centipawns"),
        moves.mate_in(col("score")).alias("mate_in"),
    )


def blunders(
    raw_games: DataFrame, band_width: int = 200, blunder_centipawns: int = 300
) -> DataFrame:
    """Compute average centipawn loss and blunder counts by speed and the moving player's rating band."""
    analysed_games = raw_games.filter(col("pgn").contains(moves.EVALUATION_MARK))
    games = with_plies(
        parse_games(analysed_games, [WHITE_ELO, BLACK_ELO, TIME_CONTROL], keep=["pgn"]),
        notes=True,
    )
    scores = transform(transform("plies", moves.evaluation), moves.centipawns).cast(
        "array<bigint>"
    )
    speed = codecs.speed(col("time_control"))
    plies = select_with_pushdown_barrier(
        games, "white_elo", "black_elo", speed.alias("speed"), scores.alias("scores")
    ).selectExpr("*", "posexplode(scores) AS (index, score)")
    centipawn_losses = plies.selectExpr(
        "speed",
        "if(index % 2 = 0, white_elo, black_elo) AS elo",
        "if(index % 2 = 0, 1, -1) * (get(scores, index - 1) - score) AS given_away",
    )
    return (
        centipawn_losses.dropna()
        .groupBy("speed", measures.floor_to(col("elo"), band_width).alias("band"))
        .agg(
            expr("count(*) AS plies"),
            expr("avg(greatest(given_away, 0)) AS mean_loss"),
            count_if(col("given_away") >= blunder_centipawns).alias("blunders"),
        )
    )


def thinking_times(raw_games: DataFrame, low_clock_seconds: int = 10) -> DataFrame:
    """Compute seconds spent per move and the number of plies played in time trouble, by speed and move number."""
    tags = extract_tags(
        raw_games.filter(col("pgn").contains(moves.CLOCK_MARK)),
        [TIME_CONTROL.tag],
        keep=["pgn"],
    )
    increment = codecs.increment_seconds(col("time_control_tag"))
    games = with_plies(
        tags.select("pgn", encoded(TIME_CONTROL), increment.alias("increment")),
        notes=True,
    )
    clocks = transform(transform("plies", moves.clock_reading), moves.clock_seconds)
    speed = codecs.speed(col("time_control"))
    timed_games = games.filter("time_control IS NOT NULL")
    game_clocks = select_with_pushdown_barrier(
        timed_games, speed.alias("speed"), "increment", clocks.alias("clocks")
    )
    plies = game_clocks.selectExpr(
        "*", "posexplode(clocks) AS (index, clock)"
    ).selectExpr(
        "speed",
        "int(index div 2 + 1) AS move_no",
        "clock",
        "try_add(get(clocks, index - 2) - clock, increment) AS spent",
    )
    return (
        plies.dropna()
        .groupBy("speed", "move_no")
        .agg(
            expr("count(*) AS plies"),
            expr("avg(greatest(spent, 0)) AS mean_seconds"),
            expr("greatest(max(spent), 0) AS max_seconds"),
            count_if(col("clock") < low_clock_seconds).alias("low_clock"),
        )
    )


def opening_explorer(
    raw_games: DataFrame, max_depth: int = 10, min_games: int = 2
) -> DataFrame:
    """Return each opening line with at least ``min_games`` games, its results and its share of the parent line.

    Games are grouped by line and next ply, which is null where a game ends. A line's total is then a window
    sum over its continuations, whose number is bounded by the notation, so no self-join is needed.
    """
    games = with_plies(parse_games(raw_games, [RESULT], keep=["pgn"])).filter(
        "size(plies) > 0"
    )
    openings = select_with_pushdown_barrier(
        games,
        "result",
        split(moves.opening_line(col("plies"), max_depth), " ").alias("plies"),
    )
    exploded = openings.selectExpr(
        "*", f"explode(sequence(1, least(size(plies) + 1, {max_depth}))) AS depth"
    )
    continuations = exploded.groupBy(
        "depth",
        expr("array_join(slice(plies, 1, depth - 1), ' ') AS stem"),
        expr("get(plies, depth - 1) AS ply"),
    ).agg(*measures.result_counts())
    shares = continuations.selectExpr(
        "*", "total_games / sum(total_games) OVER (PARTITION BY stem) AS share"
    )
    return shares.filter(
        col("ply").isNotNull() & (col("total_games") >= min_games)
    ).selectExpr(
        "ltrim(stem || ' ' || ply) AS line",
        "depth",
        "total_games AS games",
        "white_wins",
        "draws",
        "black_wins",
        "share",
    )


def frequent_lines(
    raw_games: DataFrame, depth: int = 4, min_support: float = 0.005
) -> DataFrame:
    """Return opening lines of ``depth`` plies that meet ``min_support`` among games of at least that length.

    Short lines have bounded cardinality (about 200,000 at four plies), so a task's exact counts are no
    larger than a sketch would be. At most ``1 / min_support`` lines can qualify, so a top-N query retrieves
    them along with the grand total.
    """
    games = with_plies(raw_games.select("pgn")).filter(size("plies") >= depth)
    counts = (
        games.select(moves.opening_line(col("plies"), depth).alias("line"))
        .rollup("line")
        .count()
    )
    top_lines = counts.orderBy(desc("count")).limit(math.ceil(1 / min_support) + 1)
    with_total = top_lines.selectExpr(
        "line", "count AS games", "max(count) OVER () AS total"
    )
    return with_total.filter(
        col("line").isNotNull() & (expr("games / total") >= min_support)
    )
