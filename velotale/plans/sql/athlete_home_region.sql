WITH s AS (
    SELECT athlete_id, latlng.data[1][1] AS lat, latlng.data[1][2] AS lng FROM {{_ride_tracks}} t
    WHERE len(latlng.data) > 0 AND latlng.data[1][1] IS NOT NULL AND latlng.data[1][2] IS NOT NULL
)
SELECT athlete_id, count(*) AS rides_counted,
       count(*) FILTER (WHERE lat BETWEEN 50.5 AND 53.8 AND lng BETWEEN 3.0 AND 7.5) AS in_box,
       (count(*) FILTER (WHERE lat BETWEEN 50.5 AND 53.8 AND lng BETWEEN 3.0 AND 7.5)) / count(*) AS share,
       (count(*) FILTER (WHERE lat BETWEEN 50.5 AND 53.8 AND lng BETWEEN 3.0 AND 7.5)) / count(*) > 0.5 AS mostly_inside
FROM s GROUP BY 1
