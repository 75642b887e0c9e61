WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), words AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS list
    FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
           unnest([array_to_string(list[i:i + 4], ' ') FOR i IN range(1, greatest(len(list) - 3, 2))])
               AS shingle
    FROM words
    WHERE len(list) > 0
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
)
SELECT shingles.id AS doc_id, items.id AS item_id, size AS item_shingles,
       count(*) AS shared_shingles, count(*) / size AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY shingles.id, items.id, size
HAVING 100 * count(*) >= 80 * size
