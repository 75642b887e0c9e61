-- Untouched rows, closed versions, and new versions that inherit the opening date.
WITH stored AS (
    SELECT person_id, product, tier, points, credit_limit, opened_on,
           valid_from, valid_to, is_active
    FROM account_dim
),
accepted AS (
    SELECT person_id, product, tier, points, credit_limit FROM account_batch
    WHERE person_id IS NOT NULL AND product IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY person_id, product) = 1
),
active AS (
    SELECT * FROM stored WHERE is_active
),
closing AS (
    SELECT person_id, product, min(opened_on) AS first_opened
    FROM active t JOIN accepted b USING (person_id, product)
    GROUP BY person_id, product
    HAVING count(*) FILTER (valid_from >= TIMESTAMP '2024-02-01') = 0 AND bool_or(
        (t.tier, t.points, t.credit_limit) IS DISTINCT FROM (b.tier, b.points, b.credit_limit)
    )
)
SELECT t.* FROM stored t
ANTI JOIN closing c ON t.person_id = c.person_id AND t.product = c.product AND t.is_active
UNION ALL
SELECT * REPLACE (TIMESTAMP '2024-02-01' AS valid_to, false AS is_active)
FROM active SEMI JOIN closing USING (person_id, product)
UNION ALL
SELECT b.*, first_opened, TIMESTAMP '2024-02-01', NULL, true
FROM accepted b JOIN closing USING (person_id, product)
UNION ALL
SELECT *, NULL, TIMESTAMP '2024-02-01', NULL, true
FROM accepted ANTI JOIN active USING (person_id, product)
