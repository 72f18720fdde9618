-- The number of stored games.
SELECT count(*) AS count FROM games
