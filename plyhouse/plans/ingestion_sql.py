"""DuckDB reference queries for the ``plans.ingestion`` jobs that do not decompress dumps."""

DATASET_LISTING = """
SELECT name, row_number() OVER (ORDER BY name DESC)::INT AS position,
    coalesce(game_count || ' games', 'corrupted') AS count_text,
    coalesce(strftime(ingested_at, '%Y-%m-%d %H:%M'), 'corrupted') AS time_text,
    coalesce(sum(game_count) OVER (), 0)::BIGINT AS total_games
FROM datasets"""

COUNT_AUDIT = """
SELECT coalesce(datasets.id, dataset_id) AS dataset_id, name, game_count, count(games.id) AS stored_games,
    count(games.id) FILTER (coalesce(result, white_elo, black_elo, eco, time_control) IS NULL AND opening IS NULL)
        AS empty_games,
    CASE WHEN name IS NULL THEN 'orphaned' WHEN game_count IS NULL OR ingested_at IS NULL THEN 'corrupted'
        WHEN game_count = stored_games THEN 'ok' ELSE 'mismatch' END AS state
FROM datasets FULL JOIN games ON dataset_id = datasets.id
GROUP BY 1, name, game_count, ingested_at"""

STORE_AFTER_DELETES = f"""
SELECT dataset_id, name, game_count, stored_games FROM ({COUNT_AUDIT})
WHERE name IS NULL OR name NOT IN ('standard_rated_2023-12', 'standard_rated_1999-01')"""

EMPTIED_STORE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after,
        (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE {table})) AS column_names
    FROM {table}"""
    for table in ("datasets", "games")
)
