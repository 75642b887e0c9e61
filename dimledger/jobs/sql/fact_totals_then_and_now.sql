-- Each payment once in either role.
WITH booked AS (
    SELECT p.*, name, age, city, effective_date, id IS NOT NULL AS has_version
    FROM payments p LEFT JOIN person_type2 ON id = person_id
        AND coalesce(effective_date, '-infinity') <= paid_at
        AND coalesce(end_date, 'infinity') > paid_at
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY effective_date DESC, name DESC, age DESC, city DESC
    ) = 1
),
today AS (
    SELECT * FROM person_type2 WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY effective_date DESC, name DESC, age DESC, city DESC
    ) = 1
),
roles AS (
    SELECT city, amount, true AS is_then FROM booked
    UNION ALL
    SELECT city, amount, false FROM payments LEFT JOIN today ON id = person_id
)
SELECT city, count(*) FILTER (is_then) AS payments_then,
       coalesce(sum(amount) FILTER (is_then), 0)::DECIMAL(22, 2) AS amount_then,
       count(*) FILTER (NOT is_then) AS payments_now,
       coalesce(sum(amount) FILTER (NOT is_then), 0)::DECIMAL(22, 2) AS amount_now
FROM roles
GROUP BY city
