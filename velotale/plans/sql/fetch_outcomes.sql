-- The detail fetch per activity under the two-attempt rule: only a 401 without a permission problem is retried.
WITH d AS (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at) AS n FROM {{_distinct_payloads}} p),
a AS (
    SELECT activity_id,
           max(http_status) FILTER (WHERE n = 1) AS s1, max(body) FILTER (WHERE n = 1) AS b1,
           max(http_status) FILTER (WHERE n = 2) AS s2, max(body) FILTER (WHERE n = 2) AS b2,
           count(*) FILTER (WHERE n = 2) AS has2
    FROM d GROUP BY activity_id
),
r AS (
    SELECT *, s1 = 401 AND NOT (contains(lower(b1), 'activity:read_permission') OR contains(lower(b1), 'missing'))
              AND has2 > 0 AS retried
    FROM a
),
f AS (SELECT activity_id, retried, CASE WHEN retried THEN s2 ELSE s1 END AS s, CASE WHEN retried THEN b2 ELSE b1 END AS b FROM r)
SELECT activity_id, CAST(CASE WHEN retried THEN 2 ELSE 1 END AS INTEGER) AS attempts, s AS final_status,
       s = 200 AND CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' ELSE false END AS ok
FROM f
