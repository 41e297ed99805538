-- Detail fields of every distinct successful payload that parses as a JSON object.
SELECT activity_id, fetched_at, name, distance, moving_time, start_date, type, summary_polyline FROM {{_payload_fields}} f
