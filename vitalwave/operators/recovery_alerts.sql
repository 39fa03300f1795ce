-- Sessions recovering too slowly.
-- depends: recovery_time
SELECT subject_id, session_id, session_type, avg_recovery_rate_pct_per_min, time_to_75pct_recovery_min
FROM recovery_time WHERE avg_recovery_rate_pct_per_min < 5 OR time_to_75pct_recovery_min > 15
