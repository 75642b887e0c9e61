-- The rows stamped after the last pull.
SELECT id, name, age, city, effective_date, end_date, is_current,
       greatest(created_at, updated_at) AS touched_at,
       if(created_at > TIMESTAMP '2024-01-01', 'inserted', 'updated') AS change_type
FROM person_type2
WHERE touched_at > TIMESTAMP '2024-01-01'
