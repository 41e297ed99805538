-- Pairs of rides that share at least half of the 0.01-degree cells that either covers.
WITH cells AS (
    SELECT DISTINCT p.activity_id, r.athlete_id, floor(p.lat * 100) AS y, floor(p.lng * 100) AS x
    FROM {{_points}} p JOIN {{_rides}} r USING (activity_id)
    WHERE p.lat IS NOT NULL AND p.lng IS NOT NULL
),
sizes AS (SELECT activity_id, count(*) AS n FROM cells GROUP BY activity_id),
pairs AS (
    SELECT a.activity_id AS activity_a, b.activity_id AS activity_b, a.athlete_id = b.athlete_id AS same_athlete, count(*) AS shared_cells
    FROM cells a JOIN cells b ON a.y = b.y AND a.x = b.x AND a.activity_id < b.activity_id
    GROUP BY ALL
)
SELECT p.*, shared_cells / (a.n + b.n - shared_cells) AS similarity
FROM pairs p JOIN sizes a ON a.activity_id = activity_a JOIN sizes b ON b.activity_id = activity_b
WHERE 2 * shared_cells >= a.n + b.n - shared_cells
