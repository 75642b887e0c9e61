-- Untouched rows, current rows whose city changed, and all batch rows that match nothing.
WITH stored AS (
    SELECT *, NULL::TIMESTAMP AS created_at, NULL::TIMESTAMP AS updated_at FROM person_type3
),
accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT t.* FROM stored t ANTI JOIN accepted b ON t.id = b.id
    AND t.is_current AND t.city <> b.city
UNION ALL BY NAME
SELECT t.* REPLACE (
    b.city AS city, t.city AS prev_city, TIMESTAMP '2024-02-01' AS updated_at
)
FROM stored t JOIN accepted b ON t.id = b.id
    AND t.is_current AND t.city <> b.city
UNION ALL BY NAME
SELECT id, name, age, city, note, prev_city, true AS is_current,
       TIMESTAMP '2024-02-01' AS created_at, TIMESTAMP '2024-02-01' AS updated_at
FROM person_batch ANTI JOIN stored USING (id)
