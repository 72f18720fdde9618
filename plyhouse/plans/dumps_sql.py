"""DuckDB reference queries for the ``plans.dumps`` jobs that depend only on file names and sizes."""

_FILES = "(SELECT file_name, sum(octet_length(payload))::BIGINT AS size_bytes FROM dump_blocks GROUP BY 1)"

DUMP_LISTING = f"""
SELECT file_name, kind, size_bytes, round(size_bytes / 1024 ** 3, 2)::DECIMAL(10, 2) AS size_gib
FROM (
    SELECT *, 'dump' AS kind FROM {_FILES} WHERE prefix(file_name, 'standard_rated_') AND suffix(file_name, '.pgn.zst')
    UNION ALL
    SELECT *, 'incomplete' FROM {_FILES} WHERE contains(file_name, 'downloading_') AND contains(file_name, '.tmp')
)"""

NEWEST_DUMP = f"""
SELECT file_name, month, size_bytes
FROM {_FILES} JOIN (SELECT strftime(DATE '2025-01-01' - to_months(range::INT), '%Y-%m') AS month FROM range(999))
    ON file_name = 'standard_rated_' || month || '.pgn.zst'
ORDER BY month DESC LIMIT 1"""

INGEST_VERDICTS = """
SELECT dataset,
    CASE WHEN dataset || '.pgn.zst' NOT IN (SELECT file_name FROM dump_blocks) THEN 'not_found'
        WHEN dataset IN (SELECT name FROM datasets) THEN 'already_ingested' ELSE 'ok' END AS verdict,
    dataset IN (SELECT name FROM datasets) AS registered
FROM (
    SELECT 'example_games' AS dataset
    UNION ALL SELECT strftime(DATE '2021-01-01' + to_months(range::INT), 'standard_rated_%Y-%m') FROM range(49)
)"""
