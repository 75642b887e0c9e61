-- The daily counts over the whole feed.
SELECT changed_at::DATE AS change_day, count(DISTINCT change_id) AS changes,
       count(DISTINCT id) AS persons,
       count(DISTINCT change_id) FILTER (load_at > changed_at + INTERVAL 744 HOUR) AS late_changes
FROM person_feed WHERE id IS NOT NULL AND changed_at IS NOT NULL
GROUP BY ALL
