-- Archived, rolled back and merged. After the rollback no version is new enough to make a row stale.
WITH remaining AS (
    SELECT *, if(NOT is_current AND end_date <= '2023-01-01', 'archive', 'live') AS kept_in
    FROM person_type2
    WHERE coalesce(effective_date <= '2022-06-01', true)
),
rolled_back AS (
    SELECT * FROM remaining WHERE coalesce(end_date <= '2022-06-01', true)
    UNION ALL
    SELECT * REPLACE (
        NULL AS end_date, true AS is_current, created_at AS updated_at, 'live' AS kept_in
    )
    FROM remaining WHERE end_date > '2022-06-01'
),
accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
),
closing AS (
    SELECT DISTINCT id FROM rolled_back t JOIN accepted b USING (id)
    WHERE is_current AND (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
)
SELECT t.* FROM rolled_back t ANTI JOIN closing c ON t.id = c.id AND t.is_current
UNION ALL
SELECT * REPLACE (
    TIMESTAMP '2024-02-01' AS end_date, false AS is_current, TIMESTAMP '2024-02-01' AS updated_at
)
FROM rolled_back SEMI JOIN closing USING (id) WHERE is_current
UNION ALL
SELECT id, name, age, city, note, TIMESTAMP '2024-02-01', NULL, true,
       TIMESTAMP '2024-02-01', TIMESTAMP '2024-02-01', 'live'
FROM accepted b
WHERE id IN (FROM closing) OR NOT EXISTS (FROM rolled_back t WHERE t.id = b.id AND is_current)
