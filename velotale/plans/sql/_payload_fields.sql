-- Fields of every distinct 200 payload whose body is a JSON object, with the body's own id.
WITH p AS (
    SELECT activity_id, fetched_at,
           CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN body END AS j
    FROM {{_distinct_payloads}} d
    WHERE http_status = 200
)
SELECT activity_id, fetched_at,
       coalesce(json_extract_string(j, '$.name'), 'Unknown Activity') AS name,
       CAST(json_extract(j, '$.distance') AS DOUBLE) AS distance,
       CAST(json_extract(j, '$.moving_time') AS BIGINT) AS moving_time,
       CAST(json_extract_string(j, '$.start_date') AS TIMESTAMPTZ) AS start_date,
       json_extract_string(j, '$.type') AS type,
       json_extract_string(j, '$.map.summary_polyline') AS summary_polyline,
       CAST(json_extract(j, '$.id') AS BIGINT) AS body_id
FROM p WHERE j IS NOT NULL
