-- Untouched active accounts, those that differ at any depth, and new keys.
WITH stored AS (
    SELECT *, NULL::TIMESTAMP AS created_at, NULL::TIMESTAMP AS updated_at
    FROM account_dim WHERE is_active
),
accepted AS (
    SELECT * FROM account_batch WHERE person_id IS NOT NULL AND product IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY person_id, product) = 1
),
merged AS (
    SELECT t.* FROM stored t ANTI JOIN accepted b
        ON t.person_id = b.person_id AND t.product = b.product
        AND (t.score IS DISTINCT FROM b.score OR t.tags IS DISTINCT FROM b.tags
             OR t.address IS DISTINCT FROM b.address OR t.badge IS DISTINCT FROM b.badge
             OR list_sort(map_entries(t.settings))
                IS DISTINCT FROM list_sort(map_entries(b.settings)))
    UNION ALL BY NAME
    SELECT t.* REPLACE (
        b.tags AS tags, b.address AS address, TIMESTAMP '2024-02-01' AS updated_at
    )
    FROM stored t JOIN accepted b ON t.person_id = b.person_id AND t.product = b.product
        AND (t.score IS DISTINCT FROM b.score OR t.tags IS DISTINCT FROM b.tags
             OR t.address IS DISTINCT FROM b.address OR t.badge IS DISTINCT FROM b.badge
             OR list_sort(map_entries(t.settings))
                IS DISTINCT FROM list_sort(map_entries(b.settings)))
    UNION ALL BY NAME
    SELECT person_id, product, tags, address,
           TIMESTAMP '2024-02-01' AS created_at, TIMESTAMP '2024-02-01' AS updated_at
    FROM accepted ANTI JOIN stored USING (person_id, product)
)
SELECT person_id, product, tags, address, created_at, updated_at FROM merged
