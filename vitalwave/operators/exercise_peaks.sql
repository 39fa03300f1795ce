-- Peak zone 4/5 heart rate per session and the last such sample.
-- depends: exercise_zones
SELECT subject_id, session_id, session_type, max(current_hr) AS peak_hr, max(hr_percentage) AS peak_hr_pct,
       max(measurement_timestamp) AS peak_time
FROM exercise_zones WHERE training_zone IN ('ZONE_4_VERY_HARD', 'ZONE_5_MAXIMUM')
GROUP BY subject_id, session_id, session_type
