WITH pts AS (
    SELECT activity_id, athlete_id, d[seq + 1][1] AS lat, d[seq + 1][2] AS lng
    FROM (SELECT activity_id, athlete_id, latlng.data AS d, unnest(range(len(latlng.data))) AS seq
          FROM {{_ride_tracks}} t WHERE len(latlng.data) > 0)
)
SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lng * 100) AS INTEGER) AS cell_lng,
       count(*) AS points, count(DISTINCT activity_id) AS rides, count(DISTINCT athlete_id) AS athletes
FROM pts WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY 1, 2
