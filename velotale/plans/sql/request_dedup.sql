-- Distinct (template, route) story requests with the athletes and themes sharing each.
SELECT template, route AS route_text, count(DISTINCT athlete_id) AS athletes, count(DISTINCT story_type) AS story_types
FROM {{_fanout}} f WHERE route IS NOT NULL AND route <> '' GROUP BY 1, 2
