-- The log of an uninterrupted series of loads.
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_at) AS step
    FROM (
        FROM person_feed WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, load_at ORDER BY change_id DESC) = 1
    )
),
effects AS (
    SELECT b.load_at, count(*) AS ids, count(*) FILTER (b.step = 1) AS inserted,
           count(t.id) FILTER ((t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city))
               AS updated
    FROM counted b LEFT JOIN counted t ON t.id = b.id AND t.step + 1 = b.step
    GROUP BY ALL
),
loads AS (
    SELECT load_at, count(*) AS batch_rows, count(*) - count(id) AS rejected_rows
    FROM person_feed GROUP BY ALL
)
SELECT loads.*, coalesce(e.inserted, 0) AS inserted, coalesce(e.updated, 0) AS updated,
       coalesce(e.ids - e.inserted - e.updated, 0) AS unchanged,
       coalesce(sum(e.inserted + e.updated) OVER (ORDER BY load_at), 0)::BIGINT AS table_rows
FROM loads LEFT JOIN effects e USING (load_at)
