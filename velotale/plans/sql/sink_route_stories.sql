-- Stored stories joined to their athlete's route summary, nested as route_info.
SELECT s.athlete_id, s.story_type, r.data_source, s.story,
       struct_pack(data_source := r.data_source, locations := r.locations, location_count := r.location_count,
                   activity_id := r.activity_id, total_gps_points := r.total_gps_points) AS route_info
FROM {{sink_stories}} s JOIN {{route_summary}} r USING (athlete_id)
