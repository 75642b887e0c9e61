-- Untouched rows, current rows whose city is really another one, and new ids.
WITH accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT t.* FROM person_type3 t ANTI JOIN accepted b ON t.id = b.id
    AND t.is_current AND trim(b.city, ' ') <> ''
    AND lower(trim(b.city, ' ')) <> lower(trim(coalesce(t.city, ''), ' '))
UNION ALL BY NAME
SELECT t.* REPLACE (
    b.name AS name, b.age AS age, b.city AS city, t.city AS prev_city
)
FROM person_type3 t JOIN accepted b ON t.id = b.id
    AND t.is_current AND trim(b.city, ' ') <> ''
    AND lower(trim(b.city, ' ')) <> lower(trim(coalesce(t.city, ''), ' '))
UNION ALL BY NAME
SELECT id, name, age, city, note, true AS is_current
FROM accepted ANTI JOIN person_type3 USING (id)
