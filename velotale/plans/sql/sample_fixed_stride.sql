SELECT activity_id, seq, n_points, lat, lng FROM {{_points}} p WHERE n_points <= 20 OR seq % 10 = 0
