-- Stops per athlete: visit-order towns of the latest ride, or the default stops with the reason.
WITH r AS {{latest_ride_route}},
g AS (
    SELECT athlete_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS stop_no, 'Lowmere' AS country, unnest(parts) AS town,
           data_source, fallback_reason
    FROM (SELECT *, string_split(route, ', ') AS parts FROM r WHERE data_source = 'gps')
)
SELECT * FROM g
UNION ALL
SELECT r.athlete_id, f.stop_no, f.country, f.town, r.data_source, r.fallback_reason
FROM r, fallback_places f WHERE r.data_source = 'fallback'
