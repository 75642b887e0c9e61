-- The distinct movers for each pair of cities.
WITH moves AS (
    SELECT prev_city, city, count(DISTINCT id) AS persons FROM person_type3
    WHERE is_current AND id IS NOT NULL AND prev_city <> city
    GROUP BY ALL
)
SELECT *, persons / sum(persons) OVER (PARTITION BY prev_city) AS share_of_leavers FROM moves
