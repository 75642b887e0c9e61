-- Each payment with the greatest of the versions that cover it.
SELECT p.*, name, age, city, effective_date, id IS NOT NULL AS has_version
FROM payments p LEFT JOIN person_type2 ON id = person_id
    AND coalesce(effective_date, '-infinity') <= paid_at
    AND coalesce(end_date, 'infinity') > paid_at
QUALIFY row_number() OVER (
    PARTITION BY payment_id ORDER BY effective_date DESC, name DESC, age DESC, city DESC
) = 1
