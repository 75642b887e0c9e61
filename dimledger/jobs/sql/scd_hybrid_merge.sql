-- Stored rows with corrected names, closed where age or city changed, and new versions.
WITH accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
),
current_rows AS (
    SELECT * FROM person_type2 WHERE is_current
),
compared AS (
    SELECT b.id, b.name, b.age, b.city, count(t.id) = 0 AS is_new,
           count(t.id) FILTER ((t.age, t.city) IS DISTINCT FROM (b.age, b.city)) > 0 AS changed,
           count(*) FILTER (t.effective_date >= TIMESTAMP '2024-02-01') > 0 AS too_new
    FROM accepted b LEFT JOIN current_rows t ON t.id = b.id
    GROUP BY ALL
),
applied AS (
    SELECT * FROM compared WHERE NOT (changed AND too_new)
)
SELECT t.id, if(b.id IS NULL, t.name, b.name) AS name, t.age, t.city, t.effective_date,
       if(b.changed AND t.is_current, TIMESTAMP '2024-02-01', t.end_date) AS end_date,
       if(b.changed AND t.is_current, false, t.is_current) AS is_current
FROM person_type2 t LEFT JOIN applied b ON t.id = b.id
UNION ALL
SELECT id, name, age, city, TIMESTAMP '2024-02-01', NULL, true FROM applied WHERE changed OR is_new
