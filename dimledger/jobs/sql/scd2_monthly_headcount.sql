-- Every month joined to the rows that cover its start.
SELECT first_day::DATE AS month_start, city, count(DISTINCT id) AS persons
FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 MONTH) m(first_day)
JOIN person_type2 ON coalesce(effective_date, '-infinity') <= first_day
    AND coalesce(end_date, 'infinity') > first_day
WHERE id IS NOT NULL
GROUP BY ALL
