-- The ten most played openings.
SELECT opening, count(*) AS games
FROM games
GROUP BY ALL
ORDER BY games DESC, opening NULLS LAST
LIMIT 10
