-- The greatest of each id's rows that cover the moment.
SELECT id, name, age, city, effective_date FROM person_type2
WHERE id IS NOT NULL
  AND coalesce(effective_date, '-infinity') <= TIMESTAMP '2023-01-01'
  AND coalesce(end_date, 'infinity') > TIMESTAMP '2023-01-01'
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY effective_date DESC, name DESC, age DESC, city DESC
) = 1
