-- Newest usable story per athlete and theme as a story record.
SELECT athlete_id, theme AS story_type, regexp_replace(content, '^\s+|\s+$', '', 'g') AS story,
       strftime(requested_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS generated_at, model AS model_used
FROM completions
WHERE kind = 'route_story' AND athlete_id IS NOT NULL AND theme IS NOT NULL AND status = 'ok' AND regexp_matches(content, '\S')
QUALIFY row_number() OVER (PARTITION BY athlete_id, theme ORDER BY requested_at DESC, call_id DESC) = 1
