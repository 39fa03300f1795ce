-- Effort points and minutes per exercise session.
-- depends: session_zone_summary
SELECT subject_id, session_id, session_type, sum(total_effort_points) AS total_points, sum(minutes_in_zone) AS total_minutes
FROM session_zone_summary GROUP BY subject_id, session_id, session_type ORDER BY total_points DESC, session_id
