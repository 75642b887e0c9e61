-- Each distinct record with its outcome.
SELECT DISTINCT change_id, id, load_at, changed_at,
       CASE WHEN id IS NULL THEN 'null_key' WHEN changed_at IS NULL THEN 'null_time'
            ELSE 'accepted' END AS outcome
FROM person_feed
