-- Minutes to 25/50/75 % and full recovery, and the mean rate.
-- depends: recovery_timeline, exercise_peaks
SELECT t.subject_id, t.session_id, t.session_type, p.peak_hr, p.peak_time,
       min(CASE WHEN t.recovery_pct >= 25 THEN t.seconds_since_peak END) / 60.0::DOUBLE AS time_to_25pct_recovery_min,
       min(CASE WHEN t.recovery_pct >= 50 THEN t.seconds_since_peak END) / 60.0::DOUBLE AS time_to_50pct_recovery_min,
       min(CASE WHEN t.recovery_pct >= 75 THEN t.seconds_since_peak END) / 60.0::DOUBLE AS time_to_75pct_recovery_min,
       min(CASE WHEN t.recovery_status = 'RECOVERED' THEN t.seconds_since_peak END) / 60.0::DOUBLE AS time_to_full_recovery_min,
       max(t.recovery_pct) / NULLIF(max(t.seconds_since_peak) / 60.0::DOUBLE, 0) AS avg_recovery_rate_pct_per_min
FROM recovery_timeline t JOIN exercise_peaks p ON p.session_id = t.session_id AND p.subject_id = t.subject_id
GROUP BY t.subject_id, t.session_id, t.session_type, p.peak_hr, p.peak_time
