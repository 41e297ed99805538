-- Point rows of every activity's newest stream.
SELECT activity_id, athlete_id, CAST(seq AS INTEGER) AS seq, CAST(len(d) AS INTEGER) AS n_points,
       d[seq + 1][1] AS lat, d[seq + 1][2] AS lng
FROM (SELECT activity_id, athlete_id, latlng.data AS d, unnest(range(len(latlng.data))) AS seq
      FROM {{_latest_tracks}} t WHERE latlng IS NOT NULL AND len(latlng.data) > 0)
