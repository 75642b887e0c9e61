-- Each id's last counted row, and its last move.
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_at) AS step
    FROM (
        FROM person_feed WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, load_at ORDER BY change_id DESC) = 1
    )
),
last_moves AS (
    SELECT b.id, t.city AS prev_city, b.load_at AS moved_at
    FROM counted t JOIN counted b ON t.id = b.id AND t.step + 1 = b.step
    WHERE t.city IS DISTINCT FROM b.city
    QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY b.step DESC) = 1
)
SELECT id, name, age, city, prev_city, moved_at
FROM counted LEFT JOIN last_moves USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC) = 1
