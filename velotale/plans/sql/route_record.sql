-- Per ride with a stream: all pairs, nearest-place towns of adaptive-stride points, and the pair count.
WITH r AS (SELECT t.activity_id, t.latlng.data AS d FROM {{_ride_tracks}} t WHERE t.latlng IS NOT NULL),
k AS (
    SELECT n.activity_id, n.seq, n.town FROM {{nearest_place}} n
    JOIN {{_points}} p ON p.activity_id = n.activity_id AND p.seq = n.seq
    WHERE p.n_points <= 10 OR p.seq % greatest(p.n_points // 10, 1) = 0
),
f AS (SELECT activity_id, town, min(seq) AS fs FROM k WHERE town IS NOT NULL AND town <> '' GROUP BY 1, 2),
s AS (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fs) AS sn FROM f)
SELECT r.activity_id,
       list_transform(r.d, lambda p: struct_pack(lat := p[1], lng := p[2])) AS coordinates,
       coalesce((SELECT list(s.town ORDER BY s.sn) FROM s WHERE s.activity_id = r.activity_id AND s.sn <= 10), []) AS locations,
       CAST(len(r.d) AS INTEGER) AS total_points
FROM r
