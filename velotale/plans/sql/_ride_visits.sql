-- Visit-order stops of every ride, with the ride's athlete.
SELECT v.*, r.athlete_id FROM {{places_in_visit_order}} v JOIN {{_rides}} r USING (activity_id)
