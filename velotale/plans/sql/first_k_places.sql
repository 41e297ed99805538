-- The first ten visit-order towns of each stream.
SELECT activity_id, stop_no, town FROM {{places_in_visit_order}} v WHERE stop_no <= 10
