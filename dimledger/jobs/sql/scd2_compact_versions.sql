-- A stretch begins at each start that no equal row reaches; a row belongs to the last such start.
WITH spans AS (
    SELECT *, row_number() OVER () AS n,
           coalesce(effective_date, '-infinity') AS since, coalesce(end_date, 'infinity') AS until
    FROM person_type2 WHERE id IS NOT NULL
),
covering AS (
    SELECT *, (name, age, city) AS held FROM spans WHERE since < until
),
beginnings AS (
    SELECT DISTINCT id, held, since FROM covering a
    ANTI JOIN covering b
        ON a.id = b.id AND a.held IS NOT DISTINCT FROM b.held
        AND b.since < a.since AND b.until >= a.since
),
placed AS (
    SELECT *, (
        SELECT max(since) FROM beginnings b
        WHERE b.id = a.id AND b.held IS NOT DISTINCT FROM a.held AND b.since <= a.since
    ) AS stretch
    FROM covering a
)
SELECT id, name, age, city, nullif(stretch, '-infinity') AS effective_date,
       nullif(max(until), 'infinity') AS end_date, max(until) = 'infinity' AS is_current,
       count(*) AS source_rows
FROM placed
GROUP BY id, name, age, city, stretch
