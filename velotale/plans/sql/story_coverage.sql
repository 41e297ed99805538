-- How many of the three themes have a stored story, per athlete.
SELECT a.athlete_id, CAST(count(DISTINCT s.story_type) AS INTEGER) AS themes_stored, count(DISTINCT s.story_type) = 3 AS complete
FROM athletes a
LEFT JOIN (SELECT * FROM {{sink_stories}} x WHERE story_type IN ('golden_age', 'modern', 'war_liberation')) s USING (athlete_id)
GROUP BY a.athlete_id
