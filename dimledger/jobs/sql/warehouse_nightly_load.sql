-- The merged history with its placeholders, and each payment under the greatest covering version.
WITH accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
),
closing AS (
    SELECT id FROM person_type2 t JOIN accepted b USING (id)
    WHERE is_current
    GROUP BY id
    HAVING bool_or((t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city))
       AND count(*) FILTER (t.effective_date >= TIMESTAMP '2024-02-01') = 0
),
merged AS (
    SELECT id, name, age, city, effective_date,
           if(is_current AND id IN (FROM closing), TIMESTAMP '2024-02-01', end_date) AS end_date
    FROM person_type2
    UNION ALL
    SELECT id, name, age, city, TIMESTAMP '2024-02-01', NULL
    FROM accepted b
    WHERE id IN (FROM closing) OR NOT EXISTS (FROM person_type2 t WHERE t.id = b.id AND is_current)
),
versions AS (
    SELECT *, 'matched' AS outcome FROM merged
    UNION ALL BY NAME
    SELECT DISTINCT person_id AS id, 'placeholder' AS outcome
    FROM payments ANTI JOIN merged ON merged.id = person_id
),
booked AS (
    SELECT paid_at, amount, city, coalesce(outcome, 'unmatched') AS outcome
    FROM payments LEFT JOIN versions ON id = person_id
        AND coalesce(effective_date, '-infinity') <= paid_at
        AND coalesce(end_date, 'infinity') > paid_at
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY effective_date DESC, name DESC, age DESC, city DESC
    ) = 1
)
SELECT date_trunc('month', paid_at)::DATE AS month_start, city, outcome, count(*) AS payment_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM booked
GROUP BY ALL
