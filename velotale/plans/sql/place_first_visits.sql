-- Per athlete and place: the first ride (by start, then id) whose fixed-stride points matched it, and the rides that did.
WITH m AS (
    SELECT DISTINCT n.activity_id, r.athlete_id, r.start_date, n.place_id
    FROM {{nearest_place}} n
    JOIN {{_points}} p ON p.activity_id = n.activity_id AND p.seq = n.seq
    JOIN {{_rides}} r ON r.activity_id = n.activity_id
    WHERE p.n_points <= 20 OR p.seq % 10 = 0
)
SELECT m.athlete_id, m.place_id, g.town,
       arg_min(m.activity_id, (m.start_date, m.activity_id)) AS first_activity_id,
       min(m.start_date) AS first_start_date, count(*) AS rides
FROM m JOIN gazetteer g ON g.place_id = m.place_id
GROUP BY m.athlete_id, m.place_id, g.town
