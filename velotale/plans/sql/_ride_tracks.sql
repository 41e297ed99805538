-- Newest track of every current ride.
SELECT t.* EXCLUDE (athlete_id), r.athlete_id, r.distance
FROM (SELECT * FROM tracks WHERE activity_id IN (SELECT activity_id FROM {{_rides}} r0)
      QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1) t
JOIN {{_rides}} r USING (activity_id)
