-- Untouched rows, changed current rows with each column shifted on its own, and new ids.
WITH stored AS (
    SELECT id, name, age, city, note, prev_city, NULL::INT AS prev_age, is_current,
           NULL::TIMESTAMP AS created_at, NULL::TIMESTAMP AS updated_at
    FROM person_type3
),
accepted AS (
    SELECT * FROM person_batch WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT t.* FROM stored t ANTI JOIN accepted b ON t.id = b.id
    AND t.is_current AND (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
UNION ALL BY NAME
SELECT t.* REPLACE (
    b.name AS name, b.age AS age, b.city AS city, TIMESTAMP '2024-02-01' AS updated_at,
    if(t.city IS DISTINCT FROM b.city, t.city, t.prev_city) AS prev_city,
    if(t.age IS DISTINCT FROM b.age, t.age, t.prev_age) AS prev_age
)
FROM stored t JOIN accepted b ON t.id = b.id
    AND t.is_current AND (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
UNION ALL BY NAME
SELECT id, name, age, city, note, true AS is_current,
       TIMESTAMP '2024-02-01' AS created_at, TIMESTAMP '2024-02-01' AS updated_at
FROM accepted ANTI JOIN stored USING (id)
