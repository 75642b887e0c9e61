-- Each problem found by a query of its own, comparing the rows of an id pair by pair.
WITH spans AS (
    SELECT *, row_number() OVER () AS n,
           coalesce(effective_date, '-infinity') AS since, coalesce(end_date, 'infinity') AS until
    FROM person_type2 WHERE id IS NOT NULL
),
covering AS (
    SELECT * FROM spans WHERE since < until
)
SELECT id, 'null_key' AS problem FROM person_type2 WHERE id IS NULL
UNION SELECT id, 'no_current' FROM spans GROUP BY id HAVING count(*) FILTER (is_current) = 0
UNION SELECT id, 'many_current' FROM spans GROUP BY id HAVING count(*) FILTER (is_current) > 1
UNION SELECT id, 'bad_flag' FROM spans WHERE is_current IS DISTINCT FROM (end_date IS NULL)
UNION SELECT id, 'empty_interval' FROM spans WHERE until <= since
UNION SELECT id, 'overlap' FROM covering a JOIN covering b USING (id)
      WHERE a.n <> b.n AND a.since < b.until AND b.since < a.until
UNION SELECT id, 'gap' FROM covering a
      WHERE EXISTS (FROM covering b WHERE b.id = a.id AND b.since > a.until)
        AND NOT EXISTS (
            FROM covering b WHERE b.id = a.id AND b.since <= a.until AND b.until > a.until
        )
