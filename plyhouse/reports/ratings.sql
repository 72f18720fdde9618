-- The mean rating per colour, and the lowest and highest rating of either colour.
SELECT
    CAST(try_divide(CAST(sum(white_elo) AS DECIMAL(20, 0)), count(white_elo)) AS DECIMAL(7, 2)) AS avg_white_elo,
    CAST(try_divide(CAST(sum(black_elo) AS DECIMAL(20, 0)), count(black_elo)) AS DECIMAL(7, 2)) AS avg_black_elo,
    least(min(white_elo), min(black_elo)) AS min_elo,
    greatest(max(white_elo), max(black_elo)) AS max_elo
FROM games
