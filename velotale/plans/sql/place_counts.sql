-- Total route stops against distinct (country, town) pairs.
SELECT count(*) AS total_rows, count(DISTINCT (country, town)) AS distinct_places FROM {{route_places}} p
