-- Stored rows, closed where the newest extract changes or lacks the id, and new versions.
WITH newest AS (
    SELECT max(snapshot_at) FROM person_snapshots
),
latest AS (
    SELECT * FROM person_snapshots WHERE id IS NOT NULL AND snapshot_at = (FROM newest)
),
accepted AS (
    SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY id) = 1
),
current_rows AS (
    SELECT * FROM person_type2 WHERE is_current
),
closing AS (
    SELECT id FROM current_rows ANTI JOIN latest USING (id) WHERE (FROM newest) IS NOT NULL
    UNION
    SELECT id FROM current_rows t JOIN accepted b USING (id)
    WHERE (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
    EXCEPT
    SELECT id FROM current_rows WHERE effective_date >= (FROM newest)
),
stored AS (
    SELECT t.id, name, age, city, effective_date,
           if(c.id IS NULL, end_date, (FROM newest)) AS end_date,
           if(c.id IS NULL, is_current, false) AS is_current
    FROM person_type2 t LEFT JOIN closing c ON t.id = c.id AND t.is_current
)
SELECT * FROM stored
UNION ALL
SELECT id, name, age, city, (FROM newest), NULL, true
FROM accepted ANTI JOIN (FROM stored WHERE is_current) USING (id)
