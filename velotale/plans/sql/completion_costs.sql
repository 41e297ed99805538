-- Calls and tokens per stored model name, kind and UTC day.
SELECT model, kind, CAST(requested_at AS DATE) AS day, count(*) AS calls,
       CAST(coalesce(sum(prompt_tokens), 0) AS BIGINT) AS prompt_tokens,
       CAST(coalesce(sum(completion_tokens), 0) AS BIGINT) AS completion_tokens
FROM {{_distinct_calls}} c GROUP BY ALL
