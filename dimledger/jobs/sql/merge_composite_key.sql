-- Unmatched active accounts, overwritten ones, and new keys.
WITH stored AS (
    SELECT person_id, product, tier, points, credit_limit, opened_on
    FROM account_dim WHERE is_active
),
accepted AS (
    SELECT * FROM account_batch WHERE person_id IS NOT NULL AND product IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY person_id, product) = 1
)
SELECT t.* FROM stored t ANTI JOIN accepted b ON t.person_id = b.person_id AND t.product = b.product
UNION ALL BY NAME
SELECT t.* REPLACE (
    b.tier AS tier, b.points AS points, b.credit_limit AS credit_limit
)
FROM stored t JOIN accepted b ON t.person_id = b.person_id AND t.product = b.product
UNION ALL BY NAME
SELECT person_id, product, tier, points, credit_limit
FROM accepted ANTI JOIN stored USING (person_id, product)
