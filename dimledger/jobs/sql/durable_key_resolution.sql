-- Chains are walked backwards from their ends; an id that is never reached is in or before a loop.
WITH RECURSIVE links AS (
    SELECT * FROM id_changes WHERE new_id IS NOT NULL
),
reached AS (
    SELECT id, id AS final_id, 0::BIGINT AS hops
    FROM (SELECT old_id AS id FROM id_changes UNION SELECT new_id FROM links)
    ANTI JOIN links ON old_id = id
    UNION ALL
    SELECT old_id, final_id, hops + 1 FROM reached JOIN links ON new_id = id
)
SELECT old_id, final_id, hops, final_id IS NULL AS in_loop
FROM id_changes LEFT JOIN reached ON id = old_id
