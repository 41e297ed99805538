SELECT * FROM {{_points}} p
