-- Null and repeated ids in each table.
WITH checked AS (
    SELECT 'person_batch' AS table_name, id, name, age, city FROM person_batch
    UNION ALL SELECT 'person_type1', id, name, age, city FROM person_type1
    UNION ALL SELECT 'person_type2', id, name, age, city FROM person_type2 WHERE is_current
    UNION ALL SELECT 'person_type3', id, name, age, city FROM person_type3
)
SELECT table_name, id, if(id IS NULL, 'null_key', 'duplicate_key') AS problem,
       count(*) AS row_count, count(DISTINCT (name, age, city)) AS variants
FROM checked
GROUP BY table_name, id
HAVING id IS NULL OR count(*) > 1
