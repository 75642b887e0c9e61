-- The rows that had begun by the chosen time, reopened if they ended after it.
WITH remaining AS (
    SELECT * FROM person_type2 WHERE (effective_date > TIMESTAMP '2023-07-01') IS NOT TRUE
)
SELECT * FROM remaining WHERE (end_date > TIMESTAMP '2023-07-01') IS NOT TRUE
UNION ALL
SELECT * REPLACE (NULL AS end_date, true AS is_current, created_at AS updated_at)
FROM remaining WHERE end_date > TIMESTAMP '2023-07-01'
