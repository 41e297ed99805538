-- Distinct (country, town) pairs over all routes with the first stop holding each.
SELECT country, town, athlete_id AS first_athlete_id, stop_no AS first_stop_no FROM {{route_places}} p
QUALIFY row_number() OVER (PARTITION BY country, town ORDER BY athlete_id, stop_no) = 1
