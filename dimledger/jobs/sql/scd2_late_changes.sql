-- The ids with a record, rebuilt from records and stored starts; and all other stored rows.
WITH records AS (
    SELECT * FROM person_feed WHERE id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
),
stored AS (
    SELECT * FROM person_type2 SEMI JOIN records USING (id)
    QUALIFY row_number() OVER (
        PARTITION BY id, effective_date ORDER BY name DESC, age DESC, city DESC
    ) = 1
),
points AS (
    SELECT id, name, age, city, changed_at FROM records
    UNION ALL
    SELECT id, name, age, city, effective_date
    FROM stored t ANTI JOIN records r ON r.id = t.id AND r.changed_at = t.effective_date
),
opening AS (
    SELECT * FROM points
    QUALIFY (name, age, city) IS DISTINCT FROM
        lag((name, age, city)) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
)
SELECT id, name, age, city, changed_at AS effective_date,
       lead(changed_at) OVER in_time AS end_date, end_date IS NULL AS is_current
FROM opening
WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
UNION ALL
SELECT id, name, age, city, effective_date, end_date, is_current
FROM person_type2 ANTI JOIN records USING (id)
