-- Per route: distinct places, themes requested and data source.
SELECT r.athlete_id,
       CAST((SELECT count(DISTINCT town) FROM {{route_places}} p WHERE p.athlete_id = r.athlete_id) AS INTEGER) AS place_count,
       CAST((SELECT count(*) FROM {{_fanout}} f WHERE f.athlete_id = r.athlete_id) AS INTEGER) AS theme_count,
       r.data_source
FROM {{latest_ride_route}} r
