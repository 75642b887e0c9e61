-- Each booked payment with the latest record since its version began.
WITH booked AS (
    SELECT p.*, name, age, city, effective_date, id IS NOT NULL AS has_version
    FROM payments p LEFT JOIN person_type2 ON id = person_id
        AND coalesce(effective_date, '-infinity') <= paid_at
        AND coalesce(end_date, 'infinity') > paid_at
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY effective_date DESC, name DESC, age DESC, city DESC
    ) = 1
),
corrected AS (
    SELECT payment_id, person_id, amount, p.city AS booked_city, f.city AS corrected_city, change_id
    FROM booked p JOIN person_feed f ON f.id = p.person_id
        AND changed_at BETWEEN coalesce(effective_date, '-infinity') AND paid_at
    WHERE has_version
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM corrected WHERE booked_city IS DISTINCT FROM corrected_city
