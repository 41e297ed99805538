-- Routes an athlete rode more than once.
SELECT athlete_id, route, count(*) AS rides, min(activity_id) AS first_ride, max(activity_id) AS last_ride
FROM {{all_rides_routes}} a WHERE route <> '' GROUP BY athlete_id, route HAVING count(*) >= 2
