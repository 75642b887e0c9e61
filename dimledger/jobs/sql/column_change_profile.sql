-- Each counted row against the id's row before, with the values as text.
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_at) AS step
    FROM (
        FROM person_feed WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, load_at ORDER BY change_id DESC) = 1
    )
),
pairs AS (
    SELECT b.load_at, unnest(['name', 'age', 'city']) AS column_name,
           unnest([t.name, t.age::VARCHAR, t.city]) AS old_value,
           unnest([b.name, b.age::VARCHAR, b.city]) AS new_value
    FROM counted t JOIN counted b ON t.id = b.id AND t.step + 1 = b.step
),
cells AS (
    SELECT DISTINCT load_at, unnest(['name', 'age', 'city']) AS column_name FROM person_feed
)
SELECT c.load_at, c.column_name, count(p.load_at) AS compared,
       count(*) FILTER (old_value IS NULL AND new_value IS NOT NULL) AS filled,
       count(*) FILTER (old_value IS NOT NULL AND new_value IS NULL) AS cleared,
       count(*) FILTER (old_value <> new_value) AS replaced
FROM cells c LEFT JOIN pairs p USING (load_at, column_name)
GROUP BY ALL
