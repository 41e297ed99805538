-- The latest ride per athlete, or the two default activities.
SELECT a.athlete_id, r.activity_id, c.type, 'real' AS source
FROM athletes a JOIN {{_latest_ride5}} r USING (athlete_id) JOIN {{_current}} c USING (activity_id)
UNION ALL
SELECT a.athlete_id, d.id, 'Ride', 'default'
FROM athletes a CROSS JOIN (VALUES (1::BIGINT), (2::BIGINT)) d(id)
WHERE a.athlete_id NOT IN (SELECT athlete_id FROM {{_latest_ride5}} r2)
