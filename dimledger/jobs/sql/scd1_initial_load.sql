-- Every batch row, stamped.
SELECT id, name, age, city, note,
       TIMESTAMP '2024-02-01' AS created_at, TIMESTAMP '2024-02-01' AS updated_at
FROM person_batch
