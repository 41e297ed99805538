-- The first three stops of each route, with an ellipsis when there are more.
SELECT athlete_id, array_to_string(parts[1:3], ' → ') || CASE WHEN len(parts) > 3 THEN '...' ELSE '' END AS preview
FROM (SELECT athlete_id, string_split(route, ', ') AS parts FROM {{latest_ride_route}} r)
