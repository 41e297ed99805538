-- The latest-ride summary under each setting of its two switches.
SELECT true AS use_real_data, f.use_fallback, s.*
FROM {{latest_ride_summary}} s JOIN (VALUES (true), (false)) f(use_fallback) ON f.use_fallback OR s.data_source = 'gps'
UNION ALL
SELECT false, true, athlete_id, NULL, 'fallback', 'disabled', NULL, d.n, d.route
FROM athletes CROSS JOIN (SELECT count(*) AS n, string_agg(town, ', ' ORDER BY stop_no) AS route FROM fallback_places) d
