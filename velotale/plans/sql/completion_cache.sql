-- Newest successful non-blank reply per request, outer white space removed.
SELECT request_key, call_id, kind, model, regexp_replace(content, '^\s+|\s+$', '', 'g') AS content, requested_at
FROM completions
WHERE status = 'ok' AND regexp_matches(content, '\S')
QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY requested_at DESC, call_id DESC) = 1
