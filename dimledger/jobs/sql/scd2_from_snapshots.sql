-- Runs of consecutive extracts with the same values.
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
),
runs AS (
    SELECT *, extract_no - row_number() OVER (
        PARTITION BY id, name, age, city ORDER BY extract_no
    ) AS run
    FROM cleaned
)
SELECT id, name, age, city, min(snapshot_at) AS effective_date,
       arg_max_null(next_at, extract_no) AS end_date, end_date IS NULL AS is_current
FROM runs
GROUP BY id, name, age, city, run
