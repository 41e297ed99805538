-- Each athlete's route as ordered stop rows with the region's country.
SELECT athlete_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS stop_no, 'Lowmere' AS country, unnest(parts) AS town
FROM (SELECT athlete_id, string_split(route, ', ') AS parts FROM {{latest_ride_route}} r)
