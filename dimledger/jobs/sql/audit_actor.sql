-- The first run's rows that the second leaves alone, those that it changes, and those that it adds.
WITH first_run AS (
    SELECT id, name, age, city FROM person_batch WHERE id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
second_run AS (
    SELECT id, name, age, city FROM person_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
),
written AS (
    FROM second_run EXCEPT FROM first_run
)
SELECT *, 'batch_loader' AS created_by, TIMESTAMP '2024-02-01' AS created_at,
       'batch_loader' AS updated_by, TIMESTAMP '2024-02-01' AS updated_at
FROM first_run ANTI JOIN written USING (id)
UNION ALL
SELECT *, 'batch_loader', TIMESTAMP '2024-02-01', 'feed_loader', TIMESTAMP '2024-10-01'
FROM written SEMI JOIN first_run USING (id)
UNION ALL
SELECT *, 'feed_loader', TIMESTAMP '2024-10-01', 'feed_loader', TIMESTAMP '2024-10-01'
FROM written ANTI JOIN first_run USING (id)
