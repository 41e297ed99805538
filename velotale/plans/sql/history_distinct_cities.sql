-- Distinct requested cities with request and batch counts and the first request time.
SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, count(*) AS requests, count(DISTINCT batch_id) AS batches,
       min(requested_at) AS first_requested_at
FROM city_requests WHERE city IS NOT NULL AND regexp_matches(city, '\S') GROUP BY 1
