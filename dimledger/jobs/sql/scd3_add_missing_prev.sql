-- Untouched rows, changed rows with age and city shifted as text, and unmatched batch rows.
WITH stored AS (
    SELECT *, NULL::VARCHAR AS prev_age, NULL::VARCHAR AS prev_city FROM person_type1
),
accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT t.* FROM stored t ANTI JOIN accepted b ON t.id = b.id
    AND (t.name <> b.name OR t.age <> b.age OR t.city <> b.city)
UNION ALL BY NAME
SELECT t.* REPLACE (
    b.name AS name, b.age AS age, b.city AS city, t.age::VARCHAR AS prev_age, t.city AS prev_city
)
FROM stored t JOIN accepted b ON t.id = b.id
    AND (t.name <> b.name OR t.age <> b.age OR t.city <> b.city)
UNION ALL BY NAME
SELECT id, name, age, city, note
FROM person_batch ANTI JOIN stored USING (id)
