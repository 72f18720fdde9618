"""DuckDB reference queries for the ``plans.training`` results that do not depend on learned weights."""

CLEAN_GAMES = """
SELECT *, ln(1 + time_control::DOUBLE) AS log_time FROM games
WHERE result IN (0, 1, 2) AND white_elo IS NOT NULL AND black_elo IS NOT NULL AND eco BETWEEN 0 AND 499
    AND time_control >= 0"""

NUMERIC_INPUTS = f"""
SELECT dataset_id, unnest(['white_elo', 'black_elo', 'time_control']) AS feature, unnest([1, 2, 3]) AS position,
    unnest([white_elo, black_elo, log_time]) AS value
FROM ({CLEAN_GAMES})"""

TRAINING_ROWS = f"""
SELECT id, [white_elo, black_elo, log_time] AS numeric, [eco::BIGINT] AS embeddings, result::BIGINT AS label
FROM ({CLEAN_GAMES})"""

SCALER_STATISTICS = f"""
SELECT feature, count(*) AS games, avg(value) AS mean, if(count(DISTINCT value) = 1, 1, stddev_pop(value)) AS scale
FROM ({NUMERIC_INPUTS}) GROUP BY feature"""

SCALED_GAMES = f"""
WITH scaler AS ({SCALER_STATISTICS})
SELECT id, (SELECT (white_elo - mean) / scale FROM scaler WHERE feature = 'white_elo') AS white_z,
    (SELECT (black_elo - mean) / scale FROM scaler WHERE feature = 'black_elo') AS black_z,
    (SELECT (log_time - mean) / scale FROM scaler WHERE feature = 'time_control') AS time_z, eco, result
FROM ({CLEAN_GAMES})"""

# Check for NaN as a string: DuckDB optimises away an isnan() filter based on Parquet statistics, which omit NaN.
RUN_LEADERBOARD = """
WITH epochs AS (
    FROM run_metrics WHERE metric = 'val_acc' AND metric_value::TEXT NOT LIKE '%nan'
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch_no ORDER BY logged_at DESC, metric_value DESC) = 1
), board AS (
    SELECT run_id, run_status, count(epoch_no) AS epochs_logged, max(metric_value) AS best_val_acc,
        first(epoch_no ORDER BY metric_value DESC, epoch_no) AS best_epoch,
        last(metric_value ORDER BY epoch_no) AS last_val_acc
    FROM train_runs LEFT JOIN epochs USING (run_id) GROUP BY 1, 2
)
SELECT *, CASE WHEN run_status = 'FINISHED' AND epochs_logged > 0 THEN (
    SELECT 1 + count(*) FROM board other WHERE other.run_status = 'FINISHED' AND other.best_val_acc > board.best_val_acc
) END AS place
FROM board"""

RUN_LINEAGE = r"""
WITH entries AS (
    SELECT run_id, generate_subscripts(split(dataset_summary, '; '), 1)::INT AS position,
        regexp_extract(unnest(split(dataset_summary, '; ')),
            '(?s)^(.*) \((\d+|None) games, ingested (\d{4}-\d\d-\d\d|None)\)$', ['name', 'count', 'day']) AS entry
    FROM train_runs
)
SELECT run_id, position, entry.name AS dataset, try_cast(entry.count AS BIGINT) AS logged_count,
    CASE WHEN datasets.name IS NULL THEN 'deleted'
        WHEN game_count IS DISTINCT FROM logged_count THEN 'changed'
        WHEN entry.day <> coalesce(strftime(ingested_at, '%Y-%m-%d'), 'None') THEN 'changed'
        ELSE 'current' END AS state
FROM entries LEFT JOIN datasets ON datasets.name = entry.name WHERE entry.count <> ''"""
