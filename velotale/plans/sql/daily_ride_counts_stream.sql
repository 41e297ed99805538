SELECT CAST(start_date AS DATE) AS day, count(*) AS rides, count(DISTINCT athlete_id) AS riders
FROM {{_rides}} r GROUP BY 1
