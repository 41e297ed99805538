-- Each athlete route paired with the four requested themes.
SELECT r.athlete_id, t.story_type,
       CASE WHEN t.story_type IN ('golden_age', 'modern', 'war_liberation') THEN t.story_type ELSE 'golden_age' END AS template,
       r.route, r.data_source
FROM {{latest_ride_route}} r, (VALUES ('golden_age'), ('modern'), ('war_liberation'), ('wartime')) t(story_type)
