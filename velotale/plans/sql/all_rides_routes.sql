-- The first ten band-assigned places of every ride with a non-empty stream.
WITH r AS (
    SELECT t.activity_id, t.athlete_id, len(t.latlng.data) AS n FROM {{_ride_tracks}} t
    WHERE t.latlng IS NOT NULL AND len(t.latlng.data) > 0
),
v AS (SELECT * FROM {{places_in_visit_order}} x WHERE stop_no <= 10)
SELECT r.activity_id, r.athlete_id, CAST(r.n AS INTEGER) AS n_points, CAST(count(v.town) AS INTEGER) AS location_count,
       coalesce(string_agg(v.town, ', ' ORDER BY v.stop_no), '') AS route
FROM r LEFT JOIN v ON v.activity_id = r.activity_id
GROUP BY r.activity_id, r.athlete_id, r.n
