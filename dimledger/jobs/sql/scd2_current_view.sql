-- The greatest of each id's current rows.
SELECT id, name, age, city, effective_date, count(*) OVER (PARTITION BY id) AS current_rows
FROM person_type2
WHERE id IS NOT NULL AND is_current
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY effective_date DESC, name DESC, age DESC, city DESC
) = 1
