-- One row per id and start, ending where the next begins.
WITH kept AS (
    SELECT * FROM person_type2 WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, effective_date
        ORDER BY end_date DESC NULLS FIRST, name DESC, age DESC, city DESC
    ) = 1
),
ended AS (
    SELECT *, coalesce(
        lead(effective_date) OVER (PARTITION BY id ORDER BY effective_date NULLS FIRST),
        if(end_date <= effective_date, NULL, end_date)
    ) AS new_end
    FROM kept
)
SELECT id, name, age, city, effective_date, new_end AS end_date, new_end IS NULL AS is_current
FROM ended
