-- Subjects slower than 10 minutes to 50 % recovery.
-- depends: subject_recovery_means
SELECT subject_id, avg_time_to_50pct_min FROM subject_recovery_means WHERE avg_time_to_50pct_min > 10
