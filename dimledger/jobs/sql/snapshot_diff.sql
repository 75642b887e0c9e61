-- A full join of each extract with the one before it.
WITH extracts AS (
    SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS extract_no,
           lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at
    FROM (SELECT DISTINCT snapshot_at FROM person_snapshots)
),
cleaned AS (
    SELECT * FROM person_snapshots JOIN extracts USING (snapshot_at) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, snapshot_at ORDER BY name DESC, age DESC, city DESC
    ) = 1
)
SELECT coalesce(b.snapshot_at, t.next_at) AS snapshot_at, coalesce(b.id, t.id) AS id,
       CASE WHEN t.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       t.name AS old_name, t.age AS old_age, t.city AS old_city,
       b.name AS new_name, b.age AS new_age, b.city AS new_city
FROM (FROM cleaned WHERE next_at IS NOT NULL) t
FULL JOIN (FROM cleaned WHERE extract_no > 1) b ON b.id = t.id AND b.snapshot_at = t.next_at
WHERE t.id IS NULL OR b.id IS NULL
   OR (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
