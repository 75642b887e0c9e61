-- Each payment with the outcome of its lookup.
WITH booked AS (
    SELECT p.*, name, age, city, effective_date, id IS NOT NULL AS has_version
    FROM payments p LEFT JOIN person_type2 ON id = person_id
        AND coalesce(effective_date, '-infinity') <= paid_at
        AND coalesce(end_date, 'infinity') > paid_at
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY effective_date DESC, name DESC, age DESC, city DESC
    ) = 1
)
SELECT payment_id, person_id,
       CASE WHEN person_id IS NULL OR paid_at IS NULL THEN 'incomplete'
            WHEN NOT EXISTS (FROM person_type2 WHERE id = person_id) THEN 'unknown_person'
            WHEN has_version THEN 'matched' ELSE 'no_version' END AS outcome,
       effective_date, city
FROM booked
