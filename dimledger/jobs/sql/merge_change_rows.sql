-- Both images of each changed stored row, and each new id.
WITH accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
),
changed AS (
    SELECT t, b FROM person_type1 t JOIN accepted b USING (id)
    WHERE (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
)
SELECT 'update_before' AS change_type, t.id, t.name, t.age, t.city, t.note FROM changed
UNION ALL
SELECT 'update_after', t.id, b.name, b.age, b.city, t.note FROM changed
UNION ALL
SELECT 'insert', id, name, age, city, note FROM accepted ANTI JOIN person_type1 USING (id)
