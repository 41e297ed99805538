-- Rides, kilometres and moving hours per athlete and ISO week of local start.
SELECT athlete_id, date_trunc('week', coalesce(CAST(start_date_local AS DATE), CAST(start_date AS DATE)))::DATE AS week,
       count(*) AS rides, coalesce(sum(distance) / 1000.0, 0.0) AS km, sum(moving_time) / 3600.0 AS moving_hours
FROM {{_rides}} r GROUP BY 1, 2
