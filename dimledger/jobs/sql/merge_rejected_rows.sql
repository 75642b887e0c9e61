-- Batch rows without an id, with a repeated one, or changing a version that has not begun before.
WITH batch AS (
    SELECT id, name, age, city, note, count(*) OVER (PARTITION BY id) AS copies FROM person_batch
),
current_rows AS (
    SELECT * FROM person_type2 WHERE is_current
)
SELECT 'null_key' AS reject_reason, * EXCLUDE (copies) FROM batch WHERE id IS NULL
UNION ALL
SELECT 'duplicate_key', * EXCLUDE (copies) FROM batch WHERE id IS NOT NULL AND copies > 1
UNION ALL
SELECT 'stale', * EXCLUDE (copies)
FROM batch b
SEMI JOIN current_rows t
    ON t.id = b.id AND (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
SEMI JOIN current_rows n ON n.id = b.id AND n.effective_date >= TIMESTAMP '2024-02-01'
WHERE copies = 1
