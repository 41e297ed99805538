-- Headings and file names per stored story theme and data source.
WITH t AS (
    SELECT DISTINCT theme,
           array_to_string(list_transform(string_split(replace(theme, '_', ' '), ' '),
                                          lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS heading
    FROM completions WHERE kind = 'route_story' AND theme IS NOT NULL
)
SELECT theme, data_source, heading, upper(heading) AS heading_upper, upper(data_source) AS source_upper,
       'cycling_story_' || theme || '.json' AS file_name,
       'cycling_story_' || theme || '_' || data_source || '.json' AS source_file_name
FROM t, (VALUES ('gps'), ('fallback')) s(data_source)
