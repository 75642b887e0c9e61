-- The fate of each batch row under each rule.
WITH batch AS (
    SELECT row_number() OVER () AS line, count(*) OVER (PARTITION BY id) AS copies, *
    FROM person_batch
),
compared AS (
    SELECT merge_rule, b.id, copies, count(t.id) AS stored, count(*) FILTER (is_current) AS open,
           count(*) FILTER (is_current AND t.effective_date >= '2024-02-01') AS too_new,
           count(*) FILTER (is_current AND CASE merge_rule
               WHEN 'history' THEN (t.name, t.age, t.city) IS DISTINCT FROM (b.name, b.age, b.city)
               WHEN 'condition' THEN b.age::BIGINT - t.age > 5
               ELSE t.name <> b.name OR t.age <> b.age OR t.city <> b.city
           END) AS differing
    FROM (SELECT *, unnest(['history', 'condition', 'in_place']) AS merge_rule FROM batch) b
    LEFT JOIN person_type2 t ON t.id = b.id
    GROUP BY merge_rule, line, b.id, copies
),
fates AS (
    SELECT *, CASE
        WHEN merge_rule = 'in_place' THEN CASE
            WHEN stored = 0 THEN 'insert' WHEN copies > 1 THEN 'reject'
            WHEN differing > 0 THEN 'expire' ELSE 'nothing' END
        WHEN id IS NULL OR copies > 1 THEN 'reject'
        WHEN open = 0 THEN 'insert'
        WHEN differing = 0 THEN 'nothing'
        WHEN too_new > 0 THEN 'stale'
        ELSE 'succeed'
    END AS fate
    FROM compared
)
SELECT merge_rule,
       count(*) FILTER (fate = 'reject') AS rejected_rows,
       count(*) FILTER (fate = 'stale') AS stale_rows,
       coalesce(sum(CASE fate WHEN 'succeed' THEN open WHEN 'expire' THEN differing END), 0)::BIGINT
           AS closed_rows,
       count(*) FILTER (fate IN ('insert', 'succeed')) AS inserted_rows,
       count(*) FILTER (fate = 'nothing') AS unchanged_rows
FROM (SELECT unnest(['history', 'condition', 'in_place']) AS merge_rule)
LEFT JOIN fates USING (merge_rule)
GROUP BY merge_rule
