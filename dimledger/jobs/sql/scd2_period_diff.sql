-- A full join of the states at both moments.
WITH at_start AS (
    SELECT id, name, age, city, effective_date FROM person_type2
    WHERE id IS NOT NULL
      AND coalesce(effective_date, '-infinity') <= TIMESTAMP '2023-01-01'
      AND coalesce(end_date, 'infinity') > TIMESTAMP '2023-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY effective_date DESC, name DESC, age DESC, city DESC
    ) = 1
),
at_end AS (
    SELECT id, name, age, city, effective_date FROM person_type2
    WHERE id IS NOT NULL
      AND coalesce(effective_date, '-infinity') <= TIMESTAMP '2024-01-01'
      AND coalesce(end_date, 'infinity') > TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY effective_date DESC, name DESC, age DESC, city DESC
    ) = 1
)
SELECT coalesce(b.id, t.id) AS id,
       CASE WHEN t.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       t.name AS old_name, t.age AS old_age, t.city AS old_city,
       b.name AS new_name, b.age AS new_age, b.city AS new_city
FROM at_start t FULL JOIN at_end b ON b.id = t.id
WHERE t.id IS NULL OR b.id IS NULL
   OR (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
