-- Labels of every distinct failed detail response.
SELECT activity_id, fetched_at, http_status,
       contains(lower(body), 'unauthorized') OR contains(lower(body), 'invalid')
           OR contains(lower(body), 'expired') OR contains(lower(body), '401') AS is_auth,
       contains(body, 'activity:read_permission') OR contains(lower(body), 'missing') AS is_permission,
       CASE WHEN http_status = 200 THEN 'valid' WHEN http_status = 401 THEN 'expired' ELSE 'unexpected' END AS status_class,
       json_extract_string(CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN body END,
                           '$.message') AS message
FROM {{_distinct_payloads}} d WHERE http_status <> 200
