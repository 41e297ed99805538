-- Each athlete route paired with each requested theme and its template.
SELECT athlete_id, story_type, template FROM {{_fanout}} f
