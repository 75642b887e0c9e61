-- Untouched rows, versions closed by a jump in age, and new versions.
WITH accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
),
current_rows AS (
    SELECT * FROM person_type2 WHERE is_current
),
closing AS (
    SELECT id FROM current_rows t JOIN accepted b USING (id)
    GROUP BY id
    HAVING bool_or(b.age::BIGINT - t.age > 5)
       AND count(*) FILTER (t.effective_date >= TIMESTAMP '2024-02-01') = 0
)
SELECT t.* FROM person_type2 t ANTI JOIN closing c ON t.id = c.id AND t.is_current
UNION ALL
SELECT * REPLACE (
    TIMESTAMP '2024-02-01' AS end_date, false AS is_current, TIMESTAMP '2024-02-01' AS updated_at
)
FROM current_rows SEMI JOIN closing USING (id)
UNION ALL
SELECT id, name, age, city, note, TIMESTAMP '2024-02-01', NULL, true,
       TIMESTAMP '2024-02-01', TIMESTAMP '2024-02-01'
FROM accepted b
WHERE id IN (SELECT id FROM closing) OR NOT EXISTS (FROM current_rows t WHERE t.id = b.id)
