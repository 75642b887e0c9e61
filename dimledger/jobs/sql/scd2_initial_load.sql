-- Every batch row as a first, current version.
SELECT id, name, age, city, note,
       TIMESTAMP '2024-02-01' AS effective_date, NULL::TIMESTAMP AS end_date, true AS is_current,
       TIMESTAMP '2024-02-01' AS created_at, TIMESTAMP '2024-02-01' AS updated_at
FROM person_batch
