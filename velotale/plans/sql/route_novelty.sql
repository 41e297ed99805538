-- Per ride: distinct places matched on its fixed-stride points, and those that are the athlete's first visit.
WITH m AS (
    SELECT DISTINCT n.activity_id, r.athlete_id, n.place_id
    FROM {{nearest_place}} n
    JOIN {{_points}} p ON p.activity_id = n.activity_id AND p.seq = n.seq
    JOIN {{_rides}} r ON r.activity_id = n.activity_id
    WHERE p.n_points <= 20 OR p.seq % 10 = 0
),
f AS (SELECT athlete_id, place_id, first_activity_id FROM {{place_first_visits}} v)
SELECT m.activity_id, m.athlete_id, count(*) AS places,
       count(*) FILTER (WHERE f.first_activity_id = m.activity_id) AS new_places,
       (count(*) FILTER (WHERE f.first_activity_id = m.activity_id)) / count(*) AS new_share
FROM m JOIN f ON f.athlete_id = m.athlete_id AND f.place_id = m.place_id
GROUP BY m.activity_id, m.athlete_id
