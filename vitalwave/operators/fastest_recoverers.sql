-- The five subjects fastest to 50 % recovery.
-- depends: subject_recovery_means
SELECT subject_id, avg_time_to_50pct_min FROM subject_recovery_means ORDER BY avg_time_to_50pct_min, subject_id LIMIT 5
