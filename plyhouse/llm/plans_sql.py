"""DuckDB reference queries for the jobs in ``plans`` that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
), urls AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, part.path
    FROM parts
)
SELECT urls.*, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""
