-- Each point's first-priority latitude band (inclusive, shared edges go to the smaller priority).
SELECT activity_id, seq, lat,
       (SELECT min(priority) FROM lat_bands b WHERE NOT b.is_default AND p.lat >= b.min_lat AND p.lat <= b.max_lat) AS band
FROM {{_points}} p WHERE lat IS NOT NULL
