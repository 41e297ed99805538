-- Latest-ride route per athlete with the default route as fallback (N = 5, k = 10).
WITH cur AS (
    SELECT * FROM activities
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY start_date DESC, activity_id DESC) AS rnk
    FROM cur
),
ride AS (
    SELECT athlete_id, arg_min(activity_id, rnk) AS activity_id
    FROM ranked
    WHERE rnk <= 5 AND lower(type) IN ('ride', 'cycling')
    GROUP BY athlete_id
),
trk AS (
    SELECT t.activity_id, t.latlng.data AS d
    FROM tracks t
    WHERE t.activity_id IN (SELECT activity_id FROM ride)
    QUALIFY row_number() OVER (PARTITION BY t.activity_id ORDER BY t.fetched_at DESC) = 1
),
pts AS (
    SELECT activity_id, seq, len(d) AS n, d[seq + 1][1] AS lat, d[seq + 1][2] AS lng
    FROM (SELECT activity_id, d, unnest(range(len(d))) AS seq FROM trk)
),
kept AS (
    SELECT * FROM pts
    WHERE (n <= 20 OR seq % 10 = 0)
      AND lat IS NOT NULL AND lng IS NOT NULL
      AND lat BETWEEN 50.5 AND 53.8 AND lng BETWEEN 3.0 AND 7.5
),
banded AS (
    SELECT k.*,
           (SELECT min(priority) FROM lat_bands b
             WHERE NOT b.is_default AND k.lat >= b.min_lat AND k.lat <= b.max_lat) AS band
    FROM kept k
),
named AS (
    SELECT b.activity_id, b.seq,
           c.candidates[CAST('0x' || substr(md5('42:' || b.activity_id || ':' || b.seq), 1, 8) AS BIGINT)
                        % len(c.candidates) + 1] AS town
    FROM banded b
    JOIN lat_bands c
      ON (b.band IS NOT NULL AND c.priority = b.band AND NOT c.is_default)
      OR (b.band IS NULL AND c.is_default)
),
firsts AS (
    SELECT activity_id, town, min(seq) AS first_seq
    FROM named WHERE town IS NOT NULL AND town <> ''
    GROUP BY activity_id, town
),
stops AS (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY first_seq) AS stop_no FROM firsts
),
routes AS (
    SELECT activity_id, count(*) AS cnt, string_agg(town, ', ' ORDER BY stop_no) AS route
    FROM stops WHERE stop_no <= 10
    GROUP BY activity_id
),
fb AS (
    SELECT count(*) AS cnt, string_agg(town, ', ' ORDER BY stop_no) AS route FROM fallback_places
),
joined AS (
    SELECT a.athlete_id, r.activity_id,
           CASE WHEN r.activity_id IS NULL THEN 'no_ride'
                WHEN coalesce(len(t.d), 0) = 0 THEN 'no_gps'
                WHEN ro.route IS NULL THEN 'no_places' END AS reason,
           ro.cnt, ro.route
    FROM athletes a
    LEFT JOIN ride r USING (athlete_id)
    LEFT JOIN trk t ON t.activity_id = r.activity_id
    LEFT JOIN routes ro ON ro.activity_id = r.activity_id
)
SELECT j.athlete_id, j.activity_id,
       CASE WHEN j.reason IS NULL THEN 'gps' ELSE 'fallback' END AS data_source,
       j.reason AS fallback_reason,
       CAST(CASE WHEN j.reason IS NULL THEN j.cnt ELSE fb.cnt END AS INTEGER) AS location_count,
       CASE WHEN j.reason IS NULL THEN j.route ELSE fb.route END AS route
FROM joined j, fb
