-- The whole history is rebuilt after every load, and runs of loads with the same version are
-- joined.
WITH loads AS (
    SELECT load_at, row_number() OVER (ORDER BY load_at) AS load_no,
           lead(load_at) OVER (ORDER BY load_at) AS next_load
    FROM (SELECT DISTINCT load_at FROM person_feed)
),
points AS (
    SELECT l.*, id, name, age, city, changed_at
    FROM person_feed f JOIN loads l ON f.load_at <= l.load_at
    WHERE id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_no, id, changed_at ORDER BY change_id DESC) = 1
),
opening AS (
    SELECT * FROM points
    QUALIFY (name, age, city) IS DISTINCT FROM
        lag((name, age, city)) OVER (PARTITION BY load_no, id ORDER BY changed_at NULLS FIRST)
),
versions AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY load_no, id ORDER BY changed_at) AS end_date
    FROM opening
),
runs AS (
    SELECT *, load_no - row_number() OVER (
        PARTITION BY id, name, age, city, changed_at, end_date ORDER BY load_no
    ) AS run
    FROM versions
)
SELECT id, name, age, city, changed_at AS effective_date, end_date,
       min(load_at) AS known_from, arg_max_null(next_load, load_no) AS known_to
FROM runs
GROUP BY id, name, age, city, changed_at, end_date, run
