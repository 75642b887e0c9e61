-- Every stored row beside the greatest of its id's current rows.
WITH today AS (
    SELECT * FROM person_type2 WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY effective_date DESC, name DESC, age DESC, city DESC
    ) = 1
)
SELECT t.id, t.name, t.age, t.city, t.effective_date, t.end_date, t.is_current,
       c.name AS current_name, c.age AS current_age, c.city AS current_city
FROM person_type2 t LEFT JOIN today c ON c.id = t.id
