-- A text card per logged place-history call.
SELECT call_id, upper(town) AS heading, repeat('-', length(town) + 4) AS rule,
       CASE WHEN status = 'ok' THEN regexp_replace(content, '^\s+|\s+$', '', 'g') ELSE 'Error: ' || status END AS body,
       CASE WHEN status = 'ok' THEN strftime(requested_at, '%Y-%m-%d %H:%M:%S') ELSE 'Unknown' END AS time_label,
       town || ', ' || country AS label
FROM {{_distinct_calls}} c WHERE kind = 'place_history'
