SELECT * FROM {{_latest_ride5}} l
