-- Every mention of a person, and whether that person has departed.
WITH departed AS (
    SELECT id FROM person_snapshots WHERE id IS NOT NULL
    EXCEPT
    SELECT id FROM person_snapshots
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM person_snapshots)
),
mentions AS (
    SELECT 'person_type1' AS table_name, id FROM person_type1
    UNION ALL SELECT 'person_type2', id FROM person_type2
    UNION ALL SELECT 'person_type3', id FROM person_type3
    UNION ALL SELECT 'account_dim', person_id FROM account_dim
    UNION ALL SELECT 'payments', person_id FROM payments
),
names AS (
    SELECT unnest(['person_type1', 'person_type2', 'person_type3', 'account_dim', 'payments'])
        AS table_name
)
SELECT table_name, count(gone) AS rows_before, count(*) FILTER (gone) AS rows_erased,
       count(DISTINCT id) FILTER (gone) AS persons_erased,
       count(gone) FILTER (NOT gone OR table_name = 'payments') AS rows_after,
       count(DISTINCT id) FILTER (NOT gone) AS persons_after
FROM names
LEFT JOIN (SELECT *, coalesce(id IN (FROM departed), false) AS gone FROM mentions) USING (table_name)
GROUP BY table_name
