-- Athletes whose newest stored story was written for another route than the one of their latest ride.
WITH newest AS (
    SELECT athlete_id, arg_max(call_id, (requested_at, call_id)) AS call_id FROM completions
    WHERE kind = 'route_story' AND theme IS NOT NULL AND status = 'ok' AND regexp_matches(content, '\S')
    GROUP BY athlete_id
)
SELECT n.athlete_id, n.call_id, q.route AS story_route, r.route AS current_route
FROM newest n JOIN {{latest_ride_route}} r USING (athlete_id) LEFT JOIN completion_requests q ON q.call_id = n.call_id
WHERE q.route IS DISTINCT FROM r.route
