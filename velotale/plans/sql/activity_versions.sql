-- Validity intervals of each activity's versions.
WITH d AS (SELECT DISTINCT activity_id, fetched_at, name, type, distance FROM activities),
s AS (
    SELECT *, lag(fetched_at) OVER w AS pf, lag(name) OVER w AS pn, lag(type) OVER w AS pt, lag(distance) OVER w AS pd
    FROM d WINDOW w AS (PARTITION BY activity_id ORDER BY fetched_at)
),
starts AS (
    SELECT * FROM s
    WHERE pf IS NULL OR pn IS DISTINCT FROM name OR pt IS DISTINCT FROM type OR pd IS DISTINCT FROM distance
)
SELECT activity_id,
       CAST(row_number() OVER w AS INTEGER) AS version_no,
       fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to,
       lead(fetched_at) OVER w IS NULL AS is_current,
       name, type, distance
FROM starts WINDOW w AS (PARTITION BY activity_id ORDER BY fetched_at)
