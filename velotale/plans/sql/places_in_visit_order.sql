-- Per stream, the distinct towns of fixed-stride points in order of first visit.
WITH f AS (
    SELECT activity_id, town, min(seq) AS first_seq FROM {{_assigned}} a
    WHERE (n_points <= 20 OR seq % 10 = 0) AND town IS NOT NULL AND town <> ''
    GROUP BY activity_id, town
)
SELECT activity_id, CAST(row_number() OVER (PARTITION BY activity_id ORDER BY first_seq) AS INTEGER) AS stop_no,
       town, CAST(first_seq AS INTEGER) AS first_seq
FROM f
