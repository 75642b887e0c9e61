-- Each id's last row, the last row with another city, and the row after that.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY effective_date DESC, name DESC, age DESC, city DESC
    ) AS back
    FROM person_type2 WHERE id IS NOT NULL
),
elsewhere AS (
    SELECT o.* FROM ranked l JOIN ranked o USING (id)
    WHERE l.back = 1 AND o.city IS DISTINCT FROM l.city
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY o.back) = 1
)
SELECT l.id, l.name, l.age, l.city, o.city AS prev_city, n.effective_date AS city_changed_at
FROM ranked l
LEFT JOIN elsewhere o ON o.id = l.id
LEFT JOIN ranked n ON n.id = o.id AND n.back = o.back - 1
WHERE l.back = 1
