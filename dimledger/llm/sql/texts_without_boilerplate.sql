WITH pages AS (
    SELECT doc_id, source, text, string_split(text, chr(10)) AS list,
           count(*) OVER (PARTITION BY source) AS total
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, total, unnest(list) AS line, generate_subscripts(list, 1) AS place
        FROM pages
    )
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS having_it FROM lines
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM counted
    WHERE content = '' OR having_it < 5 OR having_it / total <= 0.01
    GROUP BY doc_id
)
SELECT doc_id, source,
       CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
       coalesce(length(text), 0) - coalesce(length(rest), 0) AS chars_removed
FROM pages LEFT JOIN kept USING (doc_id)
