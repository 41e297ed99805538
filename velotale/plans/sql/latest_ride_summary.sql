-- Per athlete: latest ride among 20, its nearest-place route and point count, with fallback.
SELECT athlete_id, activity_id, data_source, fallback_reason, total_gps_points, location_count, route FROM {{_summary}} s
