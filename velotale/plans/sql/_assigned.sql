-- In-box points with their band and seeded town pick (seed 42).
WITH b AS (
    SELECT p.*, (SELECT min(priority) FROM lat_bands x WHERE NOT x.is_default AND p.lat >= x.min_lat AND p.lat <= x.max_lat) AS band
    FROM {{_points}} p
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND lat BETWEEN 50.5 AND 53.8 AND lng BETWEEN 3.0 AND 7.5
)
SELECT b.activity_id, b.athlete_id, b.seq, b.n_points, b.band,
       c.candidates[CAST('0x' || substr(md5('42:' || b.activity_id || ':' || b.seq), 1, 8) AS BIGINT) % len(c.candidates) + 1] AS town
FROM b JOIN lat_bands c
  ON (b.band IS NOT NULL AND c.priority = b.band AND NOT c.is_default) OR (b.band IS NULL AND c.is_default)
