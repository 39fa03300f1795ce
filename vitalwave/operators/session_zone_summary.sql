-- Time, points and heart rate per exercise session and zone.
-- depends: exercise_zones
SELECT subject_id, session_id, session_type, training_zone,
       count(*)::BIGINT AS seconds_in_zone,
       round(count(*) / 60.0::DOUBLE, 2) AS minutes_in_zone,
       sum(effort_points_per_minute) / 60.0::DOUBLE AS total_effort_points,
       avg(current_hr) AS avg_hr_in_zone, avg(hr_percentage) AS avg_hr_pct_in_zone
FROM exercise_zones GROUP BY ALL
