-- The age of each id's current version is taken through its loads one at a time.
WITH RECURSIVE counted AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_at) AS step
    FROM (
        FROM person_feed WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, load_at ORDER BY change_id DESC) = 1
    )
),
states AS (
    SELECT id, step, age AS held, true AS opened FROM counted WHERE step = 1
    UNION ALL
    SELECT b.id, b.step, if(b.age::BIGINT - held > 5, b.age, held), b.age::BIGINT - held > 5
    FROM states s JOIN counted b ON b.id = s.id AND b.step = s.step + 1
)
SELECT id, name, age, city, load_at AS effective_date,
       lead(load_at) OVER (PARTITION BY id ORDER BY load_at) AS end_date,
       end_date IS NULL AS is_current
FROM counted JOIN states USING (id, step)
WHERE opened
