-- Spellings of model names grouped by normal form.
SELECT lower(regexp_replace(model, '^\s+|\s+$', '', 'g')) AS model_key, CAST(count(DISTINCT model) AS INTEGER) AS variants,
       count(*) AS calls, min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM {{_distinct_calls}} c GROUP BY 1
