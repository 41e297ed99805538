-- Per detail fetch, the newest version of the activity that had landed by then, and how many landed later.
WITH p AS (SELECT DISTINCT activity_id, fetched_at FROM activity_payloads),
v AS (SELECT DISTINCT ON (activity_id, fetched_at) * FROM activities)
SELECT p.activity_id, p.fetched_at, max(v.fetched_at) FILTER (v.fetched_at <= p.fetched_at) AS version_fetched_at,
       arg_max_null(v.name, v.fetched_at) FILTER (v.fetched_at <= p.fetched_at) AS name,
       arg_max_null(v.type, v.fetched_at) FILTER (v.fetched_at <= p.fetched_at) AS type,
       arg_max_null(v.distance, v.fetched_at) FILTER (v.fetched_at <= p.fetched_at) AS distance,
       count(v.fetched_at) FILTER (v.fetched_at > p.fetched_at) AS later_versions
FROM p LEFT JOIN v USING (activity_id)
GROUP BY p.activity_id, p.fetched_at
