-- Two lookups by time, one after the other.
WITH booked AS (
    SELECT p.*, name, age, city, effective_date, id IS NOT NULL AS has_version
    FROM payments p LEFT JOIN person_type2 ON id = person_id
        AND coalesce(effective_date, '-infinity') <= paid_at
        AND coalesce(end_date, 'infinity') > paid_at
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY effective_date DESC, name DESC, age DESC, city DESC
    ) = 1
),
placed AS (
    SELECT paid_at, amount, territory
    FROM booked p LEFT JOIN city_territories t ON t.city = p.city
        AND coalesce(t.effective_date, '-infinity') <= paid_at
        AND coalesce(t.end_date, 'infinity') > paid_at
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY t.effective_date DESC, territory DESC
    ) = 1
)
SELECT date_trunc('month', paid_at)::DATE AS month_start, territory, count(*) AS payment_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM placed
GROUP BY ALL
