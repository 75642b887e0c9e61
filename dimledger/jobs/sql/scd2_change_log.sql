-- Each kept row against the one before, column by column.
WITH kept AS (
    SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY effective_date NULLS FIRST) AS step
    FROM person_type2 WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, effective_date ORDER BY name DESC, age DESC, city DESC
    ) = 1
),
pairs AS (
    SELECT b.id, b.effective_date, unnest(['name', 'age', 'city']) AS column_name,
           unnest([t.name, t.age::VARCHAR, t.city]) AS old_value,
           unnest([b.name, b.age::VARCHAR, b.city]) AS new_value
    FROM kept t JOIN kept b ON t.id = b.id AND t.step + 1 = b.step
)
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value
