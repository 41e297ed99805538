-- Newest parsed successful payload per activity whose body id is the activity's id.
SELECT activity_id, fetched_at, name, distance, moving_time, start_date, type, summary_polyline
FROM {{_payload_fields}} f WHERE body_id = activity_id
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1
