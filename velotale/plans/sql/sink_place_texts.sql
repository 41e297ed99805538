-- One history record per place-history request, from its last attempt.
SELECT request_key, town AS city,
       CASE WHEN status = 'ok' THEN
           CASE WHEN content IS NULL OR content = '' THEN 'No content generated'
                ELSE regexp_replace(content, '^\s+|\s+$', '', 'g') END
       ELSE 'Error: ' || status END AS history,
       CASE WHEN status = 'ok' THEN strftime(requested_at, '%Y-%m-%dT%H:%M:%S.%fZ') END AS generated_at,
       CASE WHEN status <> 'ok' THEN status END AS error
FROM {{_distinct_calls}} c WHERE kind = 'place_history'
QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY attempt DESC, requested_at DESC, call_id DESC) = 1
