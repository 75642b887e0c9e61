-- All stored rows, and the new ids.
WITH accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT * FROM person_type1
UNION ALL BY NAME
SELECT id, name, age, city, note,
       TIMESTAMP '2024-02-01' AS created_at, TIMESTAMP '2024-02-01' AS updated_at
FROM accepted ANTI JOIN person_type1 USING (id)
