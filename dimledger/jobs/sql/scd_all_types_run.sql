-- The row counts of a classic merge into each of the three tables.
WITH stored AS (
    SELECT 1 AS scd_type, id, name, age, city, true AS is_current FROM person_type1
    UNION ALL SELECT 2, id, name, age, city, is_current FROM person_type2
    UNION ALL SELECT 3, id, name, age, city, true FROM person_type3
),
batch AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM person_batch
),
counts AS (
    SELECT n AS scd_type,
           (SELECT count(*) FROM stored WHERE scd_type = n) AS rows_before,
           (SELECT count(*) FROM batch ANTI JOIN (FROM stored WHERE scd_type = n) USING (id))
               AS rows_inserted,
           (SELECT count(*) FROM batch SEMI JOIN (FROM stored WHERE scd_type = n) USING (id)
            WHERE copies > 1) AS rows_rejected,
           (SELECT count(*) FROM stored t JOIN batch b USING (id)
            WHERE scd_type = n AND copies = 1 AND is_current
              AND (n = 1 OR t.name <> b.name OR t.age <> b.age OR t.city <> b.city))
               AS rows_updated
    FROM (VALUES (1), (2), (3)) AS types(n)
)
SELECT *, rows_before + rows_inserted AS rows_after FROM counts
