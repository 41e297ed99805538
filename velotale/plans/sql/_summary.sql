-- Latest ride among 20 per athlete, its nearest-place route (adaptive stride, k = 10) and fallback.
WITH cur AS (SELECT * FROM activities QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY start_date DESC, activity_id DESC) AS rnk FROM cur),
ride AS (
    SELECT athlete_id, arg_min(activity_id, rnk) AS activity_id FROM ranked
    WHERE rnk <= 20 AND lower(type) IN ('ride', 'cycling') GROUP BY athlete_id
),
trk AS (
    SELECT t.activity_id, t.latlng, t.latlng.data AS d FROM tracks t
    WHERE t.activity_id IN (SELECT activity_id FROM ride)
    QUALIFY row_number() OVER (PARTITION BY t.activity_id ORDER BY t.fetched_at DESC) = 1
),
kept AS (
    SELECT n.activity_id, n.seq, trim(n.town) AS town FROM {{nearest_place}} n
    JOIN {{_points}} p ON p.activity_id = n.activity_id AND p.seq = n.seq
    WHERE n.activity_id IN (SELECT activity_id FROM ride)
      AND (p.n_points <= 10 OR p.seq % greatest(p.n_points // 10, 1) = 0)
),
f AS (SELECT activity_id, town, min(seq) AS fs FROM kept WHERE town IS NOT NULL AND town <> '' GROUP BY 1, 2),
s AS (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fs) AS sn FROM f),
routes AS (
    SELECT activity_id, count(*) AS cnt, string_agg(town, ', ' ORDER BY sn) AS route FROM s WHERE sn <= 10 GROUP BY 1
),
fb AS (SELECT count(*) AS cnt, string_agg(town, ', ' ORDER BY stop_no) AS route FROM fallback_places),
j AS (
    SELECT a.athlete_id, r.activity_id, t.activity_id IS NOT NULL AS has_track,
           CASE WHEN t.latlng IS NOT NULL THEN len(t.d) END AS n_points,
           CASE WHEN r.activity_id IS NULL THEN 'no_ride'
                WHEN coalesce(len(t.d), 0) = 0 THEN 'no_gps'
                WHEN ro.route IS NULL THEN 'no_places' END AS reason,
           ro.cnt, ro.route
    FROM athletes a
    LEFT JOIN ride r USING (athlete_id)
    LEFT JOIN trk t ON t.activity_id = r.activity_id
    LEFT JOIN routes ro ON ro.activity_id = r.activity_id
)
SELECT j.athlete_id, j.activity_id, j.has_track,
       CASE WHEN j.reason IS NULL THEN 'gps' ELSE 'fallback' END AS data_source,
       j.reason AS fallback_reason,
       CAST(j.n_points AS INTEGER) AS total_gps_points,
       CAST(CASE WHEN j.reason IS NULL THEN j.cnt ELSE fb.cnt END AS INTEGER) AS location_count,
       CASE WHEN j.reason IS NULL THEN j.route ELSE fb.route END AS route
FROM j, fb
