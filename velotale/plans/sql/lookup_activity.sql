-- Current details attached to every landed activity id.
SELECT a.activity_id, d.activity_id IS NOT NULL AS has_details, d.name AS detail_name,
       d.distance AS detail_distance, d.summary_polyline
FROM (SELECT DISTINCT activity_id FROM activities) a
LEFT JOIN {{activity_details}} d ON d.activity_id = a.activity_id
