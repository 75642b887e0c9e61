-- The last record of each id and load, with what it stands for.
SELECT load_at, id, change_id, name, age, city, note,
       count(*) OVER pair AS raw_rows, count(DISTINCT change_id) OVER pair - 1 AS superseded
FROM person_feed
WHERE id IS NOT NULL
WINDOW pair AS (PARTITION BY load_at, id)
QUALIFY row_number() OVER (PARTITION BY load_at, id ORDER BY change_id DESC) = 1
