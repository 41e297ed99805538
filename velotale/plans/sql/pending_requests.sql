-- Requests without a usable reply: attempts so far and the status of the newest call.
WITH c AS (
    SELECT *, CASE WHEN status = 'ok' AND (content IS NULL OR NOT regexp_matches(content, '\S')) THEN 'empty' ELSE status END AS s
    FROM completions
),
n AS (SELECT request_key, CAST(count(DISTINCT call_id) AS INTEGER) AS attempts FROM completions GROUP BY 1)
SELECT c.request_key, c.kind, n.attempts, c.s AS last_status
FROM c JOIN n USING (request_key)
WHERE c.request_key NOT IN (SELECT request_key FROM {{completion_cache}} cc)
QUALIFY row_number() OVER (PARTITION BY c.request_key ORDER BY c.requested_at DESC, c.call_id DESC) = 1
