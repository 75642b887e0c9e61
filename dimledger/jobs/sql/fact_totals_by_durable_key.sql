-- Chains are walked backwards from their ends, and each payment counts under its payer's end.
WITH RECURSIVE links AS (
    SELECT * FROM id_changes WHERE new_id IS NOT NULL
),
reached AS (
    SELECT DISTINCT new_id AS id, new_id AS final_id
    FROM links WHERE new_id NOT IN (SELECT old_id FROM links)
    UNION ALL
    SELECT old_id, final_id FROM reached JOIN links ON new_id = id
)
SELECT coalesce(final_id, person_id) AS durable_id, count(DISTINCT person_id) AS ids_used,
       count(*) AS payment_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM payments LEFT JOIN reached ON id = person_id
GROUP BY ALL
