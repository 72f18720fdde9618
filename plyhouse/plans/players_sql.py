"""DuckDB reference queries for the non-iterative ``plans.players`` jobs."""

from plyhouse.plans.parsing_sql import ENCODED_COLUMNS

DELIVERIES = rf"""
SELECT *, {ENCODED_COLUMNS},
    CASE WHEN regexp_full_match(utc_date_tag, '\d\d\d\d\.\d\d\.\d\d') AND NOT prefix(utc_date_tag, '0000')
        AND regexp_full_match(utc_time_tag, '\d\d:\d\d:[0-5]\d')
        THEN try_strptime(utc_date_tag || ' ' || utc_time_tag, '%Y.%m.%d %H:%M:%S') END AS played_at
FROM game_tags"""

LATEST_DELIVERIES = f"""
SELECT *, count(*) OVER (PARTITION BY site_tag) AS deliveries FROM ({DELIVERIES}) WHERE site_tag NOT IN ('', '?')
QUALIFY row_number() OVER (PARTITION BY site_tag ORDER BY received_at DESC, record_id DESC) = 1"""

PAIRINGS = f"""
FROM ({LATEST_DELIVERIES})
WHERE result IS NOT NULL AND white_tag <> black_tag
    AND white_tag NOT IN ('', '?', 'Anonymous') AND black_tag NOT IN ('', '?', 'Anonymous')"""

_SIDES = f"""
SELECT *, unnest([white_tag, black_tag]) AS player, unnest([black_tag, white_tag]) AS opponent,
    unnest([white_elo, black_elo]) AS elo, unnest([result, 2 - result]) AS points
FROM ({PAIRINGS})"""

PLAYER_RECORDS = f"""
SELECT player, count(*) AS games, count(*) FILTER (points = 2) AS wins, count(*) FILTER (points = 1) AS draws,
    count(*) FILTER (points = 0) AS losses, count(DISTINCT opponent) AS opponents, max(elo) AS peak_elo,
    first(opening ORDER BY played DESC, opening) FILTER (opening IS NOT NULL) AS top_opening
FROM (SELECT *, count(*) OVER (PARTITION BY player, opening) AS played FROM ({_SIDES})) GROUP BY player"""

DAILY_RATINGS = f"""
SELECT *, last_elo::INT - lag(last_elo) OVER (PARTITION BY player ORDER BY day) AS change
FROM (
    SELECT player, played_at::DATE AS day, count(*) AS games, min(elo) AS low_elo, max(elo) AS high_elo,
        last(elo ORDER BY played_at, record_id) AS last_elo
    FROM ({_SIDES}) WHERE played_at IS NOT NULL AND elo IS NOT NULL GROUP BY 1, 2
)"""
