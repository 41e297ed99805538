-- Current table after merging later landings into an earlier current table: newest row per activity.
SELECT activity_id, athlete_id, name, type, start_date, start_date_local, distance, moving_time, elapsed_time, fetched_at FROM {{_current}} c
