-- Failure shares per normalized model name and kind.
SELECT lower(regexp_replace(model, '^\s+|\s+$', '', 'g')) AS model_key, kind, count(*) AS calls,
       count(*) FILTER (WHERE status <> 'ok') AS errors,
       count(*) FILTER (WHERE status = 'rate_limit_error') AS rate_limited,
       count(*) FILTER (WHERE status = 'authentication_error') AS auth_failed,
       (count(*) FILTER (WHERE status <> 'ok')) / count(*) AS error_rate
FROM {{_distinct_calls}} c GROUP BY ALL
