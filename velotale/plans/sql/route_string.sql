-- Each route as prompt text and display label.
SELECT athlete_id, route AS prompt_route, replace(route, ', ', ' → ') AS label FROM {{latest_ride_route}} r
