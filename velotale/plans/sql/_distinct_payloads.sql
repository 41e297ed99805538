-- One row per (activity_id, fetched_at); rows equal in both are copies.
SELECT * FROM activity_payloads
QUALIFY row_number() OVER (PARTITION BY activity_id, fetched_at ORDER BY http_status) = 1
