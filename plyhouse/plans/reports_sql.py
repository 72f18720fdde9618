"""DuckDB reference queries for ``plans.reports``."""

from plyhouse.plans.parsing_sql import SPEED


def _rounded_quotient(
    numerator: str, denominator: str, precision: int, scale: int
) -> str:
    """Build SQL to divide and round half away from zero, using integers to avoid DuckDB's floating-point division."""
    unscaled = f"sign({numerator}) * ((2 * {10**scale} * abs({numerator}) + {denominator}) // (2 * {denominator}))"
    return (
        f"(({unscaled})::DECIMAL(18, 0) * {10**-scale})::DECIMAL({precision}, {scale})"
    )


_WINS = "count(*) FILTER (result = 2)"
_RATE = f"{_rounded_quotient(_WINS, 'nullif(count(*), 0)', 4, 3)} AS white_win_rate"
_RESULTS = f"{_WINS} AS white_wins, count(*) FILTER (result = 0) AS black_wins, count(*) FILTER (result = 1) AS draws"
_RATED = "(SELECT *, white_elo::INT - black_elo AS lead FROM games WHERE result IN (0, 1, 2) AND lead IS NOT NULL)"
_RATINGS = f"(FROM (SELECT {SPEED} AS speed, unnest([white_elo, black_elo]) AS elo FROM games) WHERE elo IS NOT NULL)"

MOST_PLAYED_OPENINGS = "SELECT opening, count(*) AS games FROM games GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10"

RESULTS_BY_OPENING = f"SELECT opening, count(*) AS total_games, {_RESULTS}, {_RATE} FROM games GROUP BY opening"

BEST_OPENINGS_FOR_WHITE = f"""
{RESULTS_BY_OPENING} HAVING count(*) > 100 ORDER BY white_win_rate DESC, opening NULLS LAST LIMIT 10"""

RATING_SUMMARY = f"""
SELECT {_rounded_quotient("sum(white_elo)", "nullif(count(white_elo), 0)", 7, 2)} AS avg_white_elo,
    {_rounded_quotient("sum(black_elo)", "nullif(count(black_elo), 0)", 7, 2)} AS avg_black_elo,
    (SELECT min(elo) FROM {_RATINGS}) AS min_elo, (SELECT max(elo) FROM {_RATINGS}) AS max_elo
FROM games"""

WINRATES_BY_GAP = f"""
SELECT CASE WHEN lead IS NULL OR lead > 200 THEN '> 200' WHEN lead >= 51 THEN '50 to 200'
        WHEN lead >= -49 THEN '-50 to 50' WHEN lead >= -200 THEN '-200 to -50' ELSE '< -200' END AS bucket,
    count(*) AS total_games, {_RATE}
FROM (SELECT *, white_elo::INT - black_elo AS lead FROM games) GROUP BY 1"""

GAME_COUNT = "SELECT count(*) AS count FROM games"


def _as_cells(report_name: str, query: str, order_by: str) -> str:
    return f"""SELECT '{report_name}' AS request, row_number() OVER (ORDER BY {order_by})::INT AS row_no, true AS found,
        list_value(unpack(COLUMNS(*)::TEXT)) AS cells FROM ({query})"""


REPORTS_AS_TEXT = " UNION ALL ".join(
    [
        _as_cells("common-openings", MOST_PLAYED_OPENINGS, "games DESC, opening"),
        _as_cells(
            "opening_winrates", BEST_OPENINGS_FOR_WHITE, "white_win_rate DESC, opening"
        ),
        _as_cells("ratings", RATING_SUMMARY, "min_elo"),
        _as_cells("elo-diff-winrates", WINRATES_BY_GAP, "bucket"),
        _as_cells("debug", GAME_COUNT, "count"),
        """SELECT 'top-players', 0, false,
            ['common-openings', 'debug', 'elo-diff-winrates', 'opening-winrates', 'ratings']""",
    ]
)

_CLUB_BLITZ = "white_elo BETWEEN 1800 AND 2000 AND black_elo BETWEEN 1800 AND 2000 AND time_control BETWEEN 180 AND 599"

CLUB_BLITZ_OPENINGS = f"""
SELECT opening, count(*) AS total_games, {_WINS} AS white_wins, {_RATE}
FROM games JOIN datasets ON dataset_id = datasets.id
WHERE {_CLUB_BLITZ} AND name >= 'standard_rated_2022-01' GROUP BY opening"""

BEST_OPENINGS_BY_LEVEL = f"""
WITH sides AS (
    SELECT *, 'white' AS colour, white_elo AS elo, result = 2 AS won FROM games
    UNION ALL SELECT *, 'black', black_elo, result = 0 FROM games
), counted AS (
    SELECT colour, {SPEED} AS speed, (floor(elo / 200) * 200)::INT AS band, opening, count(*) AS n,
        count(*) FILTER (won) AS wins, wins / n AS p, 1.96::DOUBLE AS z
    FROM sides WHERE result IN (0, 1, 2) AND opening IS NOT NULL AND elo IS NOT NULL GROUP BY 1, 2, 3, 4
), bounded AS (
    SELECT *, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS lower_bound
    FROM counted WHERE wins > 0
)
SELECT colour, speed, band,
    row_number() OVER (PARTITION BY colour, speed, band ORDER BY lower_bound DESC, n DESC, opening)::INT AS place,
    opening, n AS games, wins, lower_bound
FROM bounded QUALIFY place <= 3"""

RESULTS_BY_FAMILY = f"""
SELECT trim(regexp_extract(opening, '^[^:]*'), ' ') AS family, count(*) AS total_games,
    count(DISTINCT opening) AS openings, {_RESULTS}, {_RATE},
    first(opening ORDER BY played DESC, opening) AS top_opening
FROM (SELECT *, count(*) OVER (PARTITION BY opening) AS played FROM games) GROUP BY 1"""

RESULTS_BY_ECO = f"""
WITH coded AS (
    SELECT result, if(eco BETWEEN 0 AND 499, printf('%s%02d', 'ABCDE'[eco // 100 + 1], eco % 100), '?') AS code
    FROM games
)
SELECT level, label, count(*) AS total_games, {_RESULTS}, {_RATE}
FROM (SELECT result, unnest(['code', 'letter', 'all']) AS level, unnest([code, code[1], 'All']) AS label FROM coded)
GROUP BY 1, 2"""

MONTHLY_OPENING_TRENDS = """
WITH counted AS (
    SELECT name[-7:] AS month, opening, count(*) AS games FROM games JOIN datasets ON dataset_id = datasets.id
    WHERE regexp_full_match(name, 'standard_rated_[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY 1, 2
), shares AS (
    SELECT *, games / sum(games) OVER (PARTITION BY month) AS share,
        rank() OVER (PARTITION BY month ORDER BY games DESC)::INT AS place,
        strftime(try_cast(month || '-01' AS DATE) - 1, '%Y-%m') AS month_before
    FROM counted
)
SELECT now.* EXCLUDE (month_before),
    CASE WHEN now.month_before IN (SELECT month FROM counted) THEN coalesce(earlier.share, 0) END AS previous_share
FROM shares now LEFT JOIN shares earlier
    ON earlier.month = now.month_before AND earlier.opening IS NOT DISTINCT FROM now.opening"""

OUTCOMES_BY_SPEED = f"""
SELECT {SPEED} AS speed, (floor((white_elo::INT + black_elo) / 400) * 200)::INT AS band, count(*) AS games,
    avg((result = 2)::INT) AS white_rate, avg((result = 1)::INT) AS draw_rate, avg((result = 0)::INT) AS black_rate,
    avg((result = if(lead < 0, 2, 0))::INT) FILTER (abs(lead) > 200) AS upset_rate
FROM {_RATED} GROUP BY 1, 2"""

RATING_HISTOGRAM = f"""
SELECT *, ratings / sum(ratings) OVER (PARTITION BY speed) AS share,
    sum(ratings) OVER (PARTITION BY speed ORDER BY bin) / sum(ratings) OVER (PARTITION BY speed) AS cumulative_share
FROM (SELECT speed, (floor(elo / 100) * 100)::INT AS bin, count(*) AS ratings FROM {_RATINGS} GROUP BY 1, 2)"""

RATING_PERCENTILES = f"""
SELECT speed, percent, observations, sorted[(percent * observations + 99) // 100] AS rating
FROM (
    SELECT coalesce(speed, 'All') AS speed, count(*) AS observations, list(elo ORDER BY elo) AS sorted,
        unnest([1, 10, 25, 50, 75, 90, 99]) AS percent
    FROM {_RATINGS} GROUP BY ROLLUP (speed) HAVING count(*) > 0
)"""

SCORE_AGAINST_EXPECTATION = f"""
SELECT (floor(lead / 25) * 25)::INT AS gap, count(*) AS games, avg(result / 2) AS actual_score,
    avg(1 / (1 + pow(10, -lead / 400))) AS expected_score, avg((result = 1)::INT) AS draw_rate
FROM {_RATED} GROUP BY 1"""
