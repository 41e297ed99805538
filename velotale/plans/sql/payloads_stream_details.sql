-- Details kept current by the streaming upsert: the newest parsed payload per activity.
SELECT activity_id, fetched_at, name, distance, type, summary_polyline FROM {{activity_details}} d
