-- First landing of each activity against its end time.
WITH f AS (SELECT * FROM activities QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at) = 1)
SELECT activity_id, fetched_at AS first_fetched_at,
       (epoch_us(fetched_at) - epoch_us(start_date) - elapsed_time * 1000000) / 1000000.0 AS lag_seconds,
       (epoch_us(fetched_at) - epoch_us(start_date) - elapsed_time * 1000000) / 1000000.0 > 2592000 AS late
FROM f
