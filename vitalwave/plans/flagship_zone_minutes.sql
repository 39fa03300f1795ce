-- Minutes and effort points per exercise session and zone, facts to report.
-- depends: session_zone_summary
SELECT session_id, training_zone, seconds_in_zone, minutes_in_zone, total_effort_points FROM session_zone_summary
