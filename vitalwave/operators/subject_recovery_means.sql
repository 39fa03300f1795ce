-- Mean time to 50 % recovery per subject, NULL means left out.
-- depends: recovery_time
SELECT subject_id, avg(time_to_50pct_recovery_min) AS avg_time_to_50pct_min
FROM recovery_time GROUP BY subject_id HAVING avg(time_to_50pct_recovery_min) IS NOT NULL
