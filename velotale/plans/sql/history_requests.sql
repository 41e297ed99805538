-- Requested cities with outer white space removed; null and empty ones dropped, repeats kept.
SELECT batch_id, pos, request_id, regexp_replace(city, '^\s+|\s+$', '', 'g') AS city FROM city_requests
WHERE city IS NOT NULL AND regexp_matches(city, '\S')
