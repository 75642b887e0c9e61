-- Untouched rows, rows overwritten, expired and stamped, and stamped inserts.
WITH accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT t.* FROM person_type2 t ANTI JOIN accepted b ON t.id = b.id
    AND t.is_current AND (t.name <> b.name OR t.age <> b.age OR t.city <> b.city)
UNION ALL BY NAME
SELECT t.* REPLACE (
    b.name AS name, b.age AS age, b.city AS city,
    TIMESTAMP '2024-02-01' AS end_date, false AS is_current, TIMESTAMP '2024-02-01' AS updated_at
)
FROM person_type2 t JOIN accepted b ON t.id = b.id
    AND t.is_current AND (t.name <> b.name OR t.age <> b.age OR t.city <> b.city)
UNION ALL BY NAME
SELECT id, name, age, city, note, TIMESTAMP '2024-02-01' AS effective_date, true AS is_current,
       TIMESTAMP '2024-02-01' AS created_at, TIMESTAMP '2024-02-01' AS updated_at
FROM person_batch ANTI JOIN person_type2 USING (id)
