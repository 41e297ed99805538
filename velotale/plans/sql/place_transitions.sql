-- Direct moves between consecutive stops over all rides.
WITH v AS {{_ride_visits}}
SELECT a.town AS from_town, b.town AS to_town, count(DISTINCT a.activity_id) AS rides, count(DISTINCT a.athlete_id) AS athletes
FROM v a JOIN v b ON a.activity_id = b.activity_id AND b.stop_no = a.stop_no + 1
GROUP BY 1, 2
