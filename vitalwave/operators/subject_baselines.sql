-- Resting baseline per subject from the first minutes of each session.
-- depends: signal_minutes, build_sessions
SELECT mi.subject_id,
       avg(mi.avg_eda) AS baseline_eda, avg(mi.avg_temp) AS baseline_temp,
       avg(mi.avg_hr) AS baseline_hr, avg(mi.hr_std) AS baseline_hr_std
FROM signal_minutes mi JOIN build_sessions s ON s.session_id = mi.session_id
WHERE date_sub('minute', s.session_start_time, mi.window_start) <= 3
GROUP BY mi.subject_id
HAVING avg(mi.avg_eda) IS NOT NULL
