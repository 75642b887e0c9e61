-- As the plain upsert, but with the inserted rows stamped.
WITH accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT t.* FROM person_type1 t ANTI JOIN accepted b ON t.id = b.id
UNION ALL BY NAME
SELECT t.* REPLACE (
    b.name AS name, b.age AS age, b.city AS city
)
FROM person_type1 t JOIN accepted b ON t.id = b.id
UNION ALL BY NAME
SELECT id, name, age, city, note,
       TIMESTAMP '2024-02-01' AS created_at, TIMESTAMP '2024-02-01' AS updated_at
FROM person_batch ANTI JOIN person_type1 USING (id)
