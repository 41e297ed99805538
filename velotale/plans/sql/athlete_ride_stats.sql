WITH c AS (SELECT *, coalesce(lower(type) IN ('ride', 'cycling'), false) AS is_ride FROM {{_current}} x)
SELECT a.athlete_id,
       count(c.activity_id) FILTER (WHERE c.is_ride) AS rides,
       count(c.activity_id) FILTER (WHERE NOT c.is_ride) AS other_activities,
       coalesce(sum(c.distance) FILTER (WHERE c.is_ride) / 1000.0, 0.0) AS ride_km,
       coalesce(sum(c.moving_time) FILTER (WHERE c.is_ride) / 3600.0, 0.0) AS ride_hours,
       max(c.start_date) FILTER (WHERE c.is_ride) AS last_ride_start
FROM athletes a LEFT JOIN c USING (athlete_id)
GROUP BY a.athlete_id
