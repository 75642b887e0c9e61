-- The problems of each line. A time is good if it prints as the text it was read from.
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
SELECT line_id, 'bad_start' AS problem, effective_date, end_date
FROM parsed WHERE effective_date IS NOT NULL AND starts IS NULL
UNION ALL
SELECT line_id, 'bad_end', effective_date, end_date
FROM parsed WHERE end_date IS NOT NULL AND ends IS NULL
UNION ALL
SELECT line_id, 'end_before_start', effective_date, end_date FROM parsed WHERE ends < starts
