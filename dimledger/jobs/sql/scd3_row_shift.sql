-- Untouched rows, changed rows with their city shifted, and all batch rows that match nothing.
WITH accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT t.* FROM person_type3 t ANTI JOIN accepted b ON t.id = b.id
    AND (t.name <> b.name OR t.age <> b.age OR t.city <> b.city)
UNION ALL BY NAME
SELECT t.* REPLACE (
    b.name AS name, b.age AS age, b.city AS city, t.city AS prev_city
)
FROM person_type3 t JOIN accepted b ON t.id = b.id
    AND (t.name <> b.name OR t.age <> b.age OR t.city <> b.city)
UNION ALL BY NAME
SELECT id, name, age, city, note, prev_city
FROM person_batch ANTI JOIN person_type3 USING (id)
