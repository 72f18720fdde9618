-- The ten openings that score best for White, among those with more than 100 games.
WITH results AS (
    SELECT
        opening,
        count(*) AS total_games,
        count_if(result = 2) AS white_wins,
        count_if(result = 0) AS black_wins,
        count_if(result = 1) AS draws
    FROM games
    GROUP BY ALL
)
SELECT *, CAST(CAST(white_wins AS DECIMAL(20, 0)) / total_games AS DECIMAL(4, 3)) AS white_win_rate
FROM results
WHERE total_games > 100
ORDER BY white_win_rate DESC, opening NULLS LAST
LIMIT 10
