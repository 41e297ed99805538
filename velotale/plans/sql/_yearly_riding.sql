-- Rides, kilometres, places and favourite towns per athlete and year.
WITH r AS (
    SELECT activity_id, athlete_id, distance, year(coalesce(start_date_local, start_date AT TIME ZONE 'UTC')) AS year FROM {{_rides}}
),
v AS (
    SELECT r.athlete_id, r.year, g.place_id, regexp_replace(g.town, '^\s+|\s+$', '', 'g') AS town, count(*) AS rides
    FROM {{ride_guides}} g JOIN r USING (activity_id) GROUP BY ALL
),
n AS (
    SELECT *, min(year) OVER (PARTITION BY athlete_id, place_id) = year AS fresh,
           row_number() OVER (PARTITION BY athlete_id, year ORDER BY rides DESC, place_id) AS n
    FROM v
),
p AS (
    SELECT athlete_id, year, count(*) AS places, count(*) FILTER (fresh) AS new_places,
           string_agg(town, ', ' ORDER BY n) FILTER (n <= 10) AS highlights
    FROM n GROUP BY ALL
),
t AS (SELECT athlete_id, year, count(*) AS rides, coalesce(sum(distance) / 1000, 0) AS km FROM r GROUP BY ALL)
SELECT t.athlete_id, t.year, t.rides, t.km, coalesce(p.places, 0) AS places, coalesce(p.new_places, 0) AS new_places,
       coalesce(p.highlights, '') AS highlights
FROM t LEFT JOIN p USING (athlete_id, year)
