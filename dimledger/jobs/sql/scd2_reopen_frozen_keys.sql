-- All stored rows, and a successor to the last row of each frozen id.
WITH frozen AS (
    SELECT id FROM person_type2 GROUP BY id
    HAVING count(*) FILTER (is_current OR end_date IS NULL) = 0
)
SELECT id, name, age, city, effective_date, end_date, is_current FROM person_type2
UNION ALL
SELECT id, name, age, city, end_date, NULL, true
FROM person_type2 SEMI JOIN frozen USING (id)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY end_date DESC, effective_date DESC, name DESC, age DESC, city DESC
) = 1
