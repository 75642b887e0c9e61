-- Every pair of an account row and a person row with a common instant.
SELECT person_id, product, tier, city,
       greatest(a.valid_from, effective_date) AS valid_from, least(a.valid_to, end_date) AS valid_to
FROM account_dim a JOIN person_type2 ON id = person_id
WHERE coalesce(greatest(a.valid_from, effective_date) < least(a.valid_to, end_date), true)
