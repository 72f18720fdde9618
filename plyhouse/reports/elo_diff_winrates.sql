-- White's win rate in five ranges of the rating gap. A game that lacks a rating counts in the last range.
WITH by_gap AS (
    SELECT int(white_elo) - int(black_elo) AS gap, count(*) AS games, count_if(result = 2) AS white_wins
    FROM games
    GROUP BY ALL
)
SELECT
    CASE
        WHEN gap <= -201 THEN '< -200'
        WHEN gap <= -50 THEN '-200 to -50'
        WHEN gap <= 50 THEN '-50 to 50'
        WHEN gap <= 200 THEN '50 to 200'
        ELSE '> 200'
    END AS bucket,
    sum(games) AS total_games,
    CAST(CAST(sum(white_wins) AS DECIMAL(20, 0)) / sum(games) AS DECIMAL(4, 3)) AS white_win_rate
FROM by_gap
GROUP BY ALL
ORDER BY bucket
