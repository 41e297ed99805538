-- Attempts per request and the first attempt that gave a usable reply.
SELECT request_key,
       CAST(count(DISTINCT call_id) AS INTEGER) AS attempts,
       min(attempt) FILTER (WHERE status = 'ok' AND regexp_matches(content, '\S')) AS first_ok_attempt,
       min(attempt) FILTER (WHERE status = 'ok' AND regexp_matches(content, '\S')) IS NOT NULL AS succeeded,
       CAST(sum(latency_ms) AS BIGINT) AS total_latency_ms
FROM {{_distinct_calls}} c GROUP BY request_key
