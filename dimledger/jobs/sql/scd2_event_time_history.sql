-- A version for each record that differs from the one before it in time.
WITH points AS (
    SELECT * FROM person_feed WHERE id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
),
opening AS (
    SELECT * FROM points
    QUALIFY (name, age, city) IS DISTINCT FROM
        lag((name, age, city)) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
)
SELECT id, row_number() OVER in_time AS version_no, change_id, name, age, city,
       changed_at AS effective_date,
       lead(changed_at) OVER in_time AS end_date, end_date IS NULL AS is_current
FROM opening
WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
