-- Incomplete and repeated account keys in each table.
WITH checked AS (
    SELECT 'account_batch' AS table_name, person_id, product FROM account_batch
    UNION ALL SELECT 'account_dim', person_id, product FROM account_dim WHERE is_active
)
SELECT table_name, person_id, product,
       if(person_id IS NULL OR product IS NULL, 'null_key', 'duplicate_key') AS problem,
       count(*) AS row_count
FROM checked
GROUP BY table_name, person_id, product
HAVING person_id IS NULL OR product IS NULL OR count(*) > 1
