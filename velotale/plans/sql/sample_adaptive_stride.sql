SELECT activity_id, seq, n_points, lat, lng FROM {{_points}} p WHERE n_points <= 10 OR seq % (n_points // 10) = 0
