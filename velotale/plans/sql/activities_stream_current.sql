-- Current activities kept by a streaming upsert: newest row per activity.
SELECT activity_id, athlete_id, name, type, start_date, distance, fetched_at FROM {{_current}} c
