-- Each action counted by a query of its own.
WITH accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
),
changed AS (
    SELECT DISTINCT id FROM person_type1 t JOIN accepted b USING (id)
    WHERE (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
)
SELECT 'rejected' AS action, count(DISTINCT id) AS key_count, count(*) AS batch_rows
FROM person_batch ANTI JOIN accepted USING (id)
UNION ALL
SELECT 'not_in_batch', count(DISTINCT id), 0 FROM person_type1 ANTI JOIN person_batch USING (id)
UNION ALL
SELECT 'inserted', count(*), count(*) FROM accepted ANTI JOIN person_type1 USING (id)
UNION ALL
SELECT 'updated', count(*), count(*) FROM changed
UNION ALL
SELECT 'unchanged', count(*), count(*)
FROM accepted SEMI JOIN person_type1 USING (id) ANTI JOIN changed USING (id)
