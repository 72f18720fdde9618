"""DuckDB reference queries for the final state of the ``plans.streams`` jobs, after all rows are processed."""

from plyhouse.plans.parsing_sql import SPEED
from plyhouse.plans.players_sql import DELIVERIES, LATEST_DELIVERIES
from plyhouse.plans.reports_sql import RESULTS_BY_OPENING

PLACED_OPENINGS = f"""
SELECT * EXCLUDE (rank), CASE WHEN total_games > 100 AND rank <= 10 THEN rank::INT END AS place
FROM (
    SELECT *, row_number() OVER (PARTITION BY total_games > 100 ORDER BY white_win_rate DESC, opening) AS rank
    FROM ({RESULTS_BY_OPENING})
)"""

DAILY_ACTIVITY = f"""
SELECT played_at::DATE AS day, {SPEED} AS speed, count(*) AS games, count(*) FILTER (result = 2) AS white_wins,
    count(*) FILTER (result = 1) AS draws, avg(white_elo) AS mean_white_elo,
    count(*) FILTER (epoch_us(received_at) - epoch_us(played_at) > 86400000000) AS late_games
FROM ({DELIVERIES}) WHERE played_at IS NOT NULL GROUP BY 1, 2"""

CURRENT_GAMES = f"""
SELECT site_tag AS site, record_id, dataset, played_at, result, white_elo, black_elo, eco, opening, time_control,
    deliveries
FROM ({LATEST_DELIVERIES})"""

CURRENT_RATINGS = f"""
SELECT player, {SPEED} AS speed, last(elo ORDER BY played_at, record_id, is_white) AS latest_elo,
    max(played_at) AS last_played, max(elo) AS peak_elo
FROM (
    SELECT *, unnest([white_tag, black_tag]) AS player, unnest([white_elo, black_elo]) AS elo,
        unnest([true, false]) AS is_white
    FROM ({DELIVERIES})
)
WHERE player NOT IN ('', '?', 'Anonymous') AND elo IS NOT NULL AND played_at IS NOT NULL GROUP BY 1, 2"""
