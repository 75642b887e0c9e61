-- Each family's time is cut at all its bounds, and every piece goes to the best row that covers it.
WITH RECURSIVE links AS (
    SELECT * FROM id_changes WHERE new_id IS NOT NULL
),
reached AS (
    SELECT DISTINCT new_id AS id, new_id AS survivor, 0 AS hops
    FROM links WHERE new_id NOT IN (SELECT old_id FROM links)
    UNION ALL
    SELECT old_id, survivor, hops + 1 FROM reached JOIN links ON new_id = id
),
members AS (
    SELECT *, coalesce(effective_date, '-infinity') AS since, coalesce(end_date, 'infinity') AS until
    FROM person_type2 JOIN reached USING (id)
    QUALIFY max(hops) OVER (PARTITION BY survivor) > 0
),
winners AS (
    SELECT b.survivor, bound, id, name, age, city
    FROM (SELECT DISTINCT survivor, unnest([since, until]) AS bound FROM members) b
    LEFT JOIN members m ON m.survivor = b.survivor AND since <= bound AND bound < until
    QUALIFY row_number() OVER (
        PARTITION BY b.survivor, bound
        ORDER BY hops, since DESC, id DESC, name DESC, age DESC, city DESC
    ) = 1
),
turns AS (
    SELECT * FROM winners
    QUALIFY (id, name, age, city) IS DISTINCT FROM
        lag((id, name, age, city)) OVER (PARTITION BY survivor ORDER BY bound)
),
stretches AS (
    SELECT *, lead(bound) OVER (PARTITION BY survivor ORDER BY bound) AS next_bound FROM turns
)
SELECT survivor AS id, stretches.id AS source_id, name, age, city,
       nullif(bound, '-infinity') AS effective_date, nullif(next_bound, 'infinity') AS end_date,
       next_bound = 'infinity' AS is_current
FROM stretches WHERE stretches.id IS NOT NULL
UNION ALL
SELECT id, id, name, age, city, effective_date, end_date, is_current
FROM person_type2 ANTI JOIN members USING (id)
