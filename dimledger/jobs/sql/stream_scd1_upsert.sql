-- Each id's latest record in the whole feed.
SELECT id, name, age, city, changed_at, change_id
FROM person_feed WHERE id IS NOT NULL AND changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
