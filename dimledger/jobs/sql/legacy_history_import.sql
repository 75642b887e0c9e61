-- The good lines, typed. A time is good if it prints as the text it was read from.
WITH parsed AS (
    SELECT *,
           CASE WHEN strftime(try_cast(effective_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                     = effective_date
                 AND length(effective_date) = 19 AND effective_date >= '0001'
                THEN try_cast(effective_date AS TIMESTAMP) END AS starts,
           CASE WHEN strftime(try_cast(end_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = end_date
                 AND length(end_date) = 19 AND end_date >= '0001'
                THEN try_cast(end_date AS TIMESTAMP) END AS ends
    FROM legacy_export
)
SELECT line_id, try_cast(id AS BIGINT) AS id, name, try_cast(age AS INT) AS age, city,
       starts AS effective_date, ends AS end_date, lower(is_current) = 'true' AS is_current
FROM parsed
WHERE regexp_full_match(id, '[0-9]{1,18}')
  AND (age IS NULL OR regexp_full_match(age, '-?[0-9]{1,9}'))
  AND (effective_date IS NULL OR starts IS NOT NULL)
  AND (end_date IS NULL OR ends IS NOT NULL)
  AND coalesce(ends >= starts, true)
  AND lower(is_current) IN ('true', 'false')
