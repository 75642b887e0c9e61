-- Every id's current values and newest start are taken through its loads one at a time.
WITH RECURSIVE counted AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_at) AS step
    FROM (
        FROM person_feed WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, load_at ORDER BY change_id DESC) = 1
    )
),
current_rows AS (
    SELECT * FROM person_type2 WHERE is_current
),
states AS (
    SELECT c.id, 0::BIGINT AS step, false AS opened, max(t.effective_date) AS newest,
           coalesce(list([t.name, t.age::VARCHAR, t.city]) FILTER (t.id IS NOT NULL), []) AS held
    FROM counted c LEFT JOIN current_rows t ON t.id = c.id
    WHERE c.step = 1
    GROUP BY c.id
    UNION ALL
    SELECT id, step, opens, if(opens, load_at, newest), if(opens, [incoming], held)
    FROM (
        SELECT b.id, b.step, b.load_at, s.newest, s.held,
               [b.name, b.age::VARCHAR, b.city] AS incoming,
               list_distinct(s.held) IS DISTINCT FROM [incoming]
                   AND coalesce(s.newest < b.load_at, true) AS opens
        FROM states s JOIN counted b ON b.id = s.id AND b.step = s.step + 1
    )
),
versions AS (
    SELECT c.*, lead(load_at) OVER (PARTITION BY id ORDER BY load_at) AS end_date
    FROM counted c JOIN states USING (id, step) WHERE opened
),
closing AS (
    SELECT id, min(load_at) AS closed_at FROM versions GROUP BY id
)
SELECT t.* FROM person_type2 t ANTI JOIN closing c ON t.id = c.id AND t.is_current
UNION ALL
SELECT t.* REPLACE (closed_at AS end_date, false AS is_current, closed_at AS updated_at)
FROM current_rows t JOIN closing USING (id)
UNION ALL
SELECT id, name, age, city, note, load_at, end_date, end_date IS NULL, load_at,
       coalesce(end_date, load_at)
FROM versions
