-- Rides, athletes and matched fixed-stride points per gazetteer place.
SELECT n.place_id, g.town, count(DISTINCT n.activity_id) AS rides, count(DISTINCT r.athlete_id) AS athletes, count(*) AS points
FROM {{nearest_place}} n
JOIN {{_points}} p ON p.activity_id = n.activity_id AND p.seq = n.seq
JOIN {{_rides}} r ON r.activity_id = n.activity_id
JOIN gazetteer g ON g.place_id = n.place_id
WHERE p.n_points <= 20 OR p.seq % 10 = 0
GROUP BY n.place_id, g.town
