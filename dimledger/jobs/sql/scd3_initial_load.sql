-- Every batch row, stamped, with empty previous values.
SELECT id, name, age, city, note, NULL::VARCHAR AS prev_city, NULL::VARCHAR AS prev_age,
       TIMESTAMP '2024-02-01' AS created_at, TIMESTAMP '2024-02-01' AS updated_at
FROM person_batch
