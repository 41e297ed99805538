-- Nearest gazetteer place within 5 km of every point (brute force over a latitude band of 0.05 degrees).
WITH p AS (SELECT activity_id, seq, lat, lng FROM {{_points}} x WHERE lat IS NOT NULL AND lng IS NOT NULL),
d AS (
    SELECT p.activity_id, p.seq, g.place_id, g.town, g.country,
           CAST(round(2.0 * 6371008.8 * asin(sqrt(least(1.0,
               pow(sin((radians(g.lat) - radians(p.lat)) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(g.lat)) * pow(sin((radians(g.lng) - radians(p.lng)) / 2), 2))))) AS BIGINT)
           AS distance_m
    FROM p JOIN gazetteer g ON g.lat BETWEEN p.lat - 0.05 AND p.lat + 0.05
)
SELECT activity_id, seq, place_id, town, country, distance_m FROM d WHERE distance_m <= 5000
QUALIFY row_number() OVER (PARTITION BY activity_id, seq ORDER BY distance_m, place_id) = 1
