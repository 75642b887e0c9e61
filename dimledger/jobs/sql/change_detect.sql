-- The stored rows that differ from their batch row, column by column.
WITH accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT id, t.name IS DISTINCT FROM b.name AS name_changed,
       t.age IS DISTINCT FROM b.age AS age_changed,
       t.city IS DISTINCT FROM b.city AS city_changed,
       (t.name <> b.name OR t.age <> b.age OR t.city <> b.city) IS NOT TRUE AS null_blind_miss
FROM person_type1 t JOIN accepted b USING (id)
WHERE (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
