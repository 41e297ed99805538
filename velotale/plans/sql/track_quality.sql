WITH n AS (SELECT activity_id, CAST(count(*) AS INTEGER) AS fetches FROM tracks GROUP BY 1)
SELECT t.activity_id, n.fetches, t.latlng IS NOT NULL AS has_stream,
       CAST(coalesce(len(t.latlng.data), 0) AS INTEGER) AS n_points,
       CAST(coalesce(len(list_filter(t.latlng.data, lambda p: p IS NULL OR len(p) <> 2 OR list_has_any(list_transform(p, lambda v: v IS NULL), [true]))), 0) AS INTEGER) AS broken_pairs,
       CAST(coalesce(len(list_filter(t.latlng.data, lambda p: p[1] IS NOT NULL AND p[2] IS NOT NULL AND p[1] BETWEEN 50.5 AND 53.8 AND p[2] BETWEEN 3.0 AND 7.5)), 0) AS INTEGER) AS in_box,
       t.resolution
FROM {{_latest_tracks}} t JOIN n USING (activity_id)
