-- Current activities: newest good landed row per activity with its number of landing times.
WITH flagged AS (
    SELECT *, coalesce(start_date > fetched_at OR moving_time < 0 OR elapsed_time < 0 OR coalesce(distance < 0, false), false) AS bad
    FROM activities
),
versions AS (SELECT activity_id, CAST(count(DISTINCT fetched_at) AS INTEGER) AS versions FROM activities GROUP BY 1)
SELECT f.activity_id, athlete_id, name, type, start_date, start_date_local, distance, moving_time, elapsed_time, fetched_at,
       v.versions
FROM flagged f JOIN versions v USING (activity_id)
WHERE NOT bad
QUALIFY row_number() OVER (PARTITION BY f.activity_id ORDER BY fetched_at DESC) = 1
