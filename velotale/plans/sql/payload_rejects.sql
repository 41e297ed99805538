-- Successful payloads whose body is not a JSON object, or names another activity.
WITH p AS (
    SELECT activity_id, fetched_at, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM {{_distinct_payloads}} d WHERE http_status = 200
),
q AS (SELECT *, CAST(json_extract(CASE WHEN is_object THEN body END, '$.id') AS BIGINT) AS body_id FROM p)
SELECT activity_id, fetched_at,
       CASE WHEN NOT is_object THEN 'unparseable' ELSE 'id_mismatch' END AS reason,
       CAST(length(body) AS INTEGER) AS body_length
FROM q WHERE NOT is_object OR body_id IS NULL OR body_id <> activity_id
