-- One row per model call; rows equal in call_id are copies.
SELECT * FROM completions QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY requested_at) = 1
