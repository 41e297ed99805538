WITH pts AS (
    SELECT activity_id, distance, seq, d[seq + 1][1] AS lat, d[seq + 1][2] AS lng
    FROM (SELECT activity_id, distance, latlng.data AS d, unnest(range(len(latlng.data))) AS seq
          FROM {{_ride_tracks}} t WHERE len(latlng.data) >= 2)
    WHERE d[seq + 1] IS NOT NULL AND len(d[seq + 1]) = 2 AND d[seq + 1][1] IS NOT NULL AND d[seq + 1][2] IS NOT NULL
),
steps AS (
    SELECT activity_id, lat, lng, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng
    FROM pts WINDOW w AS (PARTITION BY activity_id ORDER BY seq)
),
len AS (
    SELECT activity_id,
           coalesce(sum(2.0 * 6371008.8 * asin(sqrt(least(1.0,
               pow(sin((radians(lat) - radians(plat)) / 2), 2)
               + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lng) - radians(plng)) / 2), 2)))))
               FILTER (WHERE plat IS NOT NULL), 0.0) AS path_m
    FROM steps GROUP BY 1
)
SELECT t.activity_id, coalesce(l.path_m, 0.0) AS path_m, t.distance AS recorded_m,
       CASE WHEN t.distance IS NOT NULL AND t.distance <> 0 THEN coalesce(l.path_m, 0.0) / t.distance END AS ratio,
       CASE WHEN t.distance IS NOT NULL AND t.distance <> 0 THEN coalesce(l.path_m, 0.0) / t.distance END IS NULL
       OR coalesce(l.path_m, 0.0) / t.distance < 0.5 OR coalesce(l.path_m, 0.0) / t.distance > 2 AS suspect
FROM {{_ride_tracks}} t LEFT JOIN len l USING (activity_id)
WHERE len(t.latlng.data) >= 2
