-- Recovery per session type over sessions reaching 50 %.
-- depends: recovery_time
SELECT session_type, count(DISTINCT subject_id)::BIGINT AS subjects,
       round(avg(peak_hr), 1) AS avg_peak_hr,
       round(avg(time_to_50pct_recovery_min), 1) AS avg_time_to_50pct_min,
       round(avg(time_to_75pct_recovery_min), 1) AS avg_time_to_75pct_min,
       round(avg(avg_recovery_rate_pct_per_min), 2) AS avg_recovery_rate
FROM recovery_time WHERE time_to_50pct_recovery_min IS NOT NULL
GROUP BY session_type
