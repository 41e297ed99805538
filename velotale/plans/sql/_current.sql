-- Newest landed version of every activity.
SELECT * FROM activities
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1
