-- A version for each counted row that differs from the id's row before.
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_at) AS step
    FROM (
        FROM person_feed WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, load_at ORDER BY change_id DESC) = 1
    )
),
versions AS (
    SELECT b.*, lead(b.load_at) OVER (PARTITION BY b.id ORDER BY b.load_at) AS end_date
    FROM counted b LEFT JOIN counted t ON t.id = b.id AND t.step + 1 = b.step
    WHERE b.step = 1 OR (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
)
SELECT id, name, age, city, note, load_at AS effective_date, end_date,
       end_date IS NULL AS is_current, load_at AS created_at,
       coalesce(end_date, load_at) AS updated_at
FROM versions
