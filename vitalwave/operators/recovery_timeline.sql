-- Heart rate after each session's peak.
-- depends: exercise_zones, exercise_peaks
SELECT z.subject_id, z.session_id, z.session_type, z.measurement_timestamp, z.current_hr, p.peak_hr,
       date_sub('second', p.peak_time, z.measurement_timestamp) AS seconds_since_peak,
       100.0::DOUBLE * (p.peak_hr - z.current_hr) / NULLIF(p.peak_hr, 0) AS recovery_pct,
       CASE WHEN z.current_hr / NULLIF(z.estimated_max_hr, 0) < 0.6 THEN 'RECOVERED' ELSE 'RECOVERING' END AS recovery_status
FROM exercise_zones z JOIN exercise_peaks p
  ON p.subject_id = z.subject_id AND p.session_id = z.session_id AND p.session_type = z.session_type
WHERE z.measurement_timestamp >= p.peak_time
