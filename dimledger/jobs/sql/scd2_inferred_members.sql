-- All stored rows, and a placeholder for each unknown payer.
SELECT id, name, age, city, effective_date, end_date, is_current, false AS is_inferred
FROM person_type2
UNION ALL
SELECT DISTINCT person_id, NULL, NULL, NULL, NULL, NULL, true, true
FROM payments ANTI JOIN person_type2 ON id = person_id
WHERE person_id IS NOT NULL
