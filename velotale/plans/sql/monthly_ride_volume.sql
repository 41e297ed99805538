SELECT date_trunc('month', coalesce(CAST(start_date_local AS DATE), CAST(start_date AS DATE)))::DATE AS month,
       count(*) AS rides, count(DISTINCT athlete_id) AS riders, coalesce(sum(distance) / 1000.0, 0.0) AS km
FROM {{_rides}} r GROUP BY 1
