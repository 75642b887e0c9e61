-- Each id's lowest current age and newest start are taken through its loads one at a time.
WITH RECURSIVE counted AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_at) AS step
    FROM (
        FROM person_feed WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, load_at ORDER BY change_id DESC) = 1
    )
),
states AS (
    SELECT id, 0::BIGINT AS step, false AS opened, count(is_current) = 0 AS vacant,
           min(t.age) AS held, coalesce(max(effective_date), '-infinity') AS newest
    FROM (SELECT DISTINCT id FROM counted)
    LEFT JOIN (FROM person_type2 WHERE is_current) t USING (id)
    GROUP BY id
    UNION ALL
    SELECT b.id, b.step, vacant OR (b.age::BIGINT - held > 5 AND newest < load_at) AS opens, false,
           if(opens, b.age, held), newest
    FROM states s JOIN counted b ON b.id = s.id AND b.step = s.step + 1
),
opening AS (
    SELECT *, lead(load_at) OVER (PARTITION BY id ORDER BY load_at) AS next_load
    FROM counted JOIN states USING (id, step)
    WHERE opened
),
closing AS (
    SELECT id, min(load_at) AS closed_at FROM opening GROUP BY id
)
SELECT t.* REPLACE (
    coalesce(closed_at, end_date) AS end_date,
    if(closed_at IS NULL, is_current, false) AS is_current,
    coalesce(closed_at, updated_at) AS updated_at
)
FROM person_type2 t LEFT JOIN closing c ON t.id = c.id AND t.is_current
UNION ALL
SELECT id, name, age, city, note, load_at, next_load, next_load IS NULL,
       load_at, coalesce(next_load, load_at)
FROM opening
