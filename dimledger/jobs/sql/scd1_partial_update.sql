-- Untouched rows, rows with a new city, and new ids that have nothing but a city.
WITH accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT t.* FROM person_type1 t ANTI JOIN accepted b ON t.id = b.id
    AND t.city IS DISTINCT FROM b.city
UNION ALL BY NAME
SELECT t.* REPLACE (
    b.city AS city, TIMESTAMP '2024-02-01' AS updated_at
)
FROM person_type1 t JOIN accepted b ON t.id = b.id
    AND t.city IS DISTINCT FROM b.city
UNION ALL BY NAME
SELECT id, city,
       TIMESTAMP '2024-02-01' AS created_at, TIMESTAMP '2024-02-01' AS updated_at
FROM accepted ANTI JOIN person_type1 USING (id)
