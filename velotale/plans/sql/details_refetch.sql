-- Current activities whose parsed details are missing or older than their newest landed version.
SELECT c.activity_id, c.athlete_id, c.fetched_at AS activity_fetched_at, d.fetched_at AS details_fetched_at,
       CASE WHEN d.fetched_at IS NULL THEN 'missing' ELSE 'stale' END AS reason
FROM {{_current}} c LEFT JOIN {{activity_details}} d ON d.activity_id = c.activity_id
WHERE d.fetched_at IS NULL OR d.fetched_at < c.fetched_at
