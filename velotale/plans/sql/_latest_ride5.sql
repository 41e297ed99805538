-- Newest ride among each athlete's five newest current activities.
SELECT athlete_id, arg_min(activity_id, rnk) AS activity_id, arg_min(start_date, rnk) AS start_date, CAST(min(rnk) AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY start_date DESC, activity_id DESC) AS rnk FROM {{_current}} c)
WHERE rnk <= 5 AND lower(type) IN ('ride', 'cycling')
GROUP BY athlete_id
