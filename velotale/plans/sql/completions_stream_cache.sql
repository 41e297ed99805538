-- Reply cache kept by the streaming upsert.
SELECT request_key, call_id, content, requested_at FROM {{completion_cache}} c
