-- The route summary record per athlete, stamped with the run's fixed time.
SELECT athlete_id, data_source, string_split(route, ', ') AS locations, location_count,
       CASE WHEN has_track THEN activity_id END AS activity_id,
       CASE WHEN has_track THEN total_gps_points END AS total_gps_points,
       fallback_reason, TIMESTAMP '2024-02-01 12:00:00.000001' AS generated_at
FROM {{_summary}} s
