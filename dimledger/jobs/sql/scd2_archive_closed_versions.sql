-- Every stored row, with where it is kept.
SELECT *, if(NOT is_current AND end_date <= TIMESTAMP '2023-01-01', 'archive', 'live') AS kept_in,
       if(kept_in = 'archive', year(end_date)::INT, NULL) AS archive_year
FROM person_type2
