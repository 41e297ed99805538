-- A text card per logged place-description call.
SELECT call_id, upper(town) || ', ' || country AS heading, repeat('-', length(town) + length(country) + 6) AS rule,
       CASE WHEN status = 'ok' THEN regexp_replace(content, '^\s+|\s+$', '', 'g') ELSE 'Error: ' || status END AS body,
       CASE WHEN status = 'ok' THEN strftime(requested_at, '%Y-%m-%d %H:%M:%S') ELSE 'Unknown' END AS time_label
FROM {{_distinct_calls}} c WHERE kind = 'place_description'
