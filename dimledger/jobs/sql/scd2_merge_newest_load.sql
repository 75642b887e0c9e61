-- Untouched rows, versions that the newest load closes, and those it opens.
WITH newest AS (
    SELECT max(load_at) FROM person_feed
),
accepted AS (
    SELECT * FROM person_feed WHERE id IS NOT NULL AND load_at = (FROM newest)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
),
current_rows AS (
    SELECT * FROM person_type2 WHERE is_current
),
closing AS (
    SELECT id FROM current_rows t JOIN accepted b USING (id)
    GROUP BY id
    HAVING bool_or((t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city))
       AND count(*) FILTER (t.effective_date >= (FROM newest)) = 0
)
SELECT t.* FROM person_type2 t ANTI JOIN closing c ON t.id = c.id AND t.is_current
UNION ALL
SELECT * REPLACE (
    (FROM newest) AS end_date, false AS is_current, (FROM newest) AS updated_at
)
FROM current_rows SEMI JOIN closing USING (id)
UNION ALL
SELECT id, name, age, city, note, (FROM newest), NULL, true,
       (FROM newest), (FROM newest)
FROM accepted b
WHERE id IN (SELECT id FROM closing) OR NOT EXISTS (FROM current_rows t WHERE t.id = b.id)
