-- Ten newest current activities per athlete.
SELECT athlete_id, CAST(rnk AS INTEGER) AS rank, activity_id, type, start_date
FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY start_date DESC, activity_id DESC) AS rnk FROM {{_current}} c)
WHERE rnk <= 10
