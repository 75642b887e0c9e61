-- The ids in the symmetric difference of the two sets of values.
WITH type1 AS (
    SELECT id, name, age, city FROM person_type1 WHERE id IS NOT NULL
),
type2 AS (
    SELECT id, name, age, city FROM person_type2 WHERE id IS NOT NULL AND is_current
),
disputed AS (
    SELECT DISTINCT id FROM ((FROM type1 EXCEPT FROM type2) UNION (FROM type2 EXCEPT FROM type1))
),
counted AS (
    SELECT id, (SELECT count(*) FROM type1 WHERE id = d.id) AS type1_rows,
           (SELECT count(*) FROM type2 WHERE id = d.id) AS type2_rows
    FROM disputed d
)
SELECT id,
       CASE WHEN type2_rows = 0 THEN 'only_type1' WHEN type1_rows = 0 THEN 'only_type2'
            ELSE 'different' END AS status,
       type1_rows, type2_rows
FROM counted
