-- Connected components of the undirected place transition graph, labelled by their smallest town.
WITH RECURSIVE nodes AS (SELECT DISTINCT town FROM {{_ride_visits}} v),
edges AS (
    SELECT from_town AS s, to_town AS d FROM {{place_transitions}} t1
    UNION SELECT to_town, from_town FROM {{place_transitions}} t2
    UNION SELECT town, town FROM nodes
),
reach(town, other) AS (
    SELECT s, d FROM edges
    UNION SELECT r.town, e.d FROM reach r JOIN edges e ON r.other = e.s
),
lab AS (SELECT town, min(other) AS component FROM reach GROUP BY town)
SELECT town, component, count(*) OVER (PARTITION BY component) AS size FROM lab
