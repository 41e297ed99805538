SELECT activity_id, athlete_id, type, start_date FROM {{_rides}} r
