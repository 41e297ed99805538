-- Newest track of every activity.
SELECT * FROM tracks
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1
