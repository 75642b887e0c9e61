-- Every row is taken through its id's loads one at a time; its last state is the result.
WITH RECURSIVE counted AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_at) AS step
    FROM (
        FROM person_feed WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, load_at ORDER BY change_id DESC) = 1
    )
),
states AS (
    SELECT * FROM (
        SELECT *, 0 AS step FROM person_type1
        UNION ALL
        SELECT id, name, age, city, note, load_at, load_at, step
        FROM counted ANTI JOIN person_type1 USING (id) WHERE step = 1
    )
    UNION ALL
    SELECT t.id, b.name, b.age, b.city, t.note, t.created_at,
           if((t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city),
              b.load_at, t.updated_at),
           b.step
    FROM states t JOIN counted b ON b.id = t.id AND b.step = t.step + 1
)
SELECT * EXCLUDE (step)
FROM states s ANTI JOIN counted c ON c.id = s.id AND c.step = s.step + 1
