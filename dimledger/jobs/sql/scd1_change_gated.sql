-- Untouched rows, changed rows with a fresh stamp, and new ids.
WITH accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT t.* FROM person_type1 t ANTI JOIN accepted b ON t.id = b.id
    AND (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
UNION ALL BY NAME
SELECT t.* REPLACE (
    b.name AS name, b.age AS age, b.city AS city, TIMESTAMP '2024-02-01' AS updated_at
)
FROM person_type1 t JOIN accepted b ON t.id = b.id
    AND (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
UNION ALL BY NAME
SELECT id, name, age, city, note,
       TIMESTAMP '2024-02-01' AS created_at, TIMESTAMP '2024-02-01' AS updated_at
FROM accepted ANTI JOIN person_type1 USING (id)
