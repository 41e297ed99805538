SELECT activity_id, seq, lat, lng FROM {{_points}} p
WHERE lat IS NOT NULL AND lng IS NOT NULL AND lat BETWEEN 50.5 AND 53.8 AND lng BETWEEN 3.0 AND 7.5
