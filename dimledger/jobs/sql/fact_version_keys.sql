-- Each payment with the highest number among the versions that cover it.
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY effective_date NULLS FIRST, id) AS number
    FROM person_type2 WHERE id IS NOT NULL
)
SELECT p.*, max(number) AS version_key
FROM payments p LEFT JOIN numbered ON id = person_id
    AND coalesce(effective_date, '-infinity') <= paid_at
    AND coalesce(end_date, 'infinity') > paid_at
GROUP BY ALL
