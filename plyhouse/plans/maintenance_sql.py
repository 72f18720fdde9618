"""DuckDB reference queries for the ``plans.maintenance`` jobs that do not decompress dumps."""

STORE_AFTER_PURGE = """
WITH judged AS (
    SELECT dataset_id, white_elo, CASE
        WHEN opening IS NULL AND greatest(result, white_elo, black_elo, eco, time_control) IS NULL THEN false
        WHEN least(result, eco, time_control) < 0 OR result > 2 OR eco > 499 THEN false
        WHEN least(white_elo, black_elo) < 1 OR greatest(white_elo, black_elo) > 4000 THEN false
        ELSE true END AS stays
    FROM games
), totals AS (
    SELECT coalesce(id, dataset_id) AS dataset_id, name, game_count AS recorded,
        count(*) FILTER (stays) AS stored_games, coalesce(sum(white_elo) FILTER (stays), 0)::BIGINT AS white_elo_sum,
        count(*) FILTER (NOT stays) AS deleted_games
    FROM datasets FULL JOIN judged ON dataset_id = id
    GROUP BY 1, 2, 3
)
SELECT dataset_id, name,
    CASE WHEN deleted_games > 0 AND recorded < deleted_games THEN 0 ELSE recorded - deleted_games END AS game_count,
    stored_games, white_elo_sum, deleted_games
FROM totals"""

MERGED_OPENINGS = r"""
WITH spellings AS (
    SELECT opening AS spelling, count(*) AS played,
        lower(nfc_normalize(trim(regexp_replace(opening, '[ \t\r\n\x{a0}]+', ' ', 'g'), ' '))) AS name
    FROM games GROUP BY opening
), merged AS (
    SELECT *, first_value(spelling) OVER (PARTITION BY name ORDER BY played DESC, spelling) AS opening FROM spellings
)
SELECT opening, sum(played)::BIGINT AS games, count(*) - 1 AS merged_spellings,
    coalesce(sum(played) FILTER (spelling <> opening), 0)::BIGINT AS respelled_games
FROM merged GROUP BY opening"""
