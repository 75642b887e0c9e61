-- The history of all upserts and deletes, however they were split up.
WITH extracts AS (
    SELECT snapshot_at, lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at
    FROM (SELECT DISTINCT snapshot_at FROM person_snapshots)
),
records AS (
    SELECT id, changed_at, change_id, name, age, city, false AS deletes FROM person_feed
    UNION ALL BY NAME
    SELECT id, next_at AS changed_at, true AS deletes
    FROM person_snapshots s JOIN extracts USING (snapshot_at)
    WHERE NOT EXISTS (FROM person_snapshots n WHERE n.id = s.id AND n.snapshot_at = next_at)
),
points AS (
    SELECT * FROM records WHERE id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY deletes DESC, change_id DESC) = 1
),
turns AS (
    SELECT * FROM points
    QUALIFY (deletes, name, age, city) IS DISTINCT FROM
        lag((deletes, name, age, city)) OVER (PARTITION BY id ORDER BY changed_at)
)
SELECT id, name, age, city, changed_at AS effective_date,
       lead(changed_at) OVER in_time AS end_date, end_date IS NULL AS is_current,
       lead(if(deletes, 'delete', 'update')) OVER in_time AS ended_by
FROM turns
WINDOW in_time AS (PARTITION BY id ORDER BY changed_at)
QUALIFY NOT deletes
