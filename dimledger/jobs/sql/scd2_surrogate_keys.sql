-- The distinct versions, numbered in one sort.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY effective_date NULLS FIRST, id) AS version_key
    FROM (SELECT DISTINCT id, effective_date FROM person_type2 WHERE id IS NOT NULL)
)
SELECT *, row_number() OVER in_time AS version_no, lag(version_key) OVER in_time AS previous_key
FROM numbered
WINDOW in_time AS (PARTITION BY id ORDER BY version_key)
