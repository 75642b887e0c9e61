-- Each id's first row, overwritten by the first later one that differs; and all keyless rows.
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_at) AS step
    FROM (
        FROM person_feed WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, load_at ORDER BY change_id DESC) = 1
    )
),
expiring AS (
    SELECT b.* FROM counted t JOIN counted b USING (id)
    WHERE t.step = 1 AND (t.name <> b.name OR t.age <> b.age OR t.city <> b.city)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY b.step) = 1
)
SELECT id, name, age, city, load_at AS effective_date, NULL::TIMESTAMP AS end_date,
       true AS is_current
FROM counted ANTI JOIN expiring USING (id) WHERE step = 1
UNION ALL
SELECT id, b.name, b.age, b.city, t.load_at, b.load_at, false
FROM counted t JOIN expiring b USING (id) WHERE t.step = 1
UNION ALL
SELECT id, name, age, city, load_at, NULL, true FROM person_feed WHERE id IS NULL
