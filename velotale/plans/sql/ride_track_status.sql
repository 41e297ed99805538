SELECT r.activity_id, r.athlete_id,
       CASE WHEN t.activity_id IS NULL THEN 'no_track' WHEN t.latlng IS NULL THEN 'no_stream' ELSE 'with_track' END AS status,
       CASE WHEN t.latlng IS NOT NULL THEN CAST(len(t.latlng.data) AS INTEGER) END AS n_points
FROM {{_rides}} r LEFT JOIN {{_ride_tracks}} t USING (activity_id)
