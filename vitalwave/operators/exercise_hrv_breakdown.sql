-- Minutes and mean RMSSD per subject, category and status in exercise sessions.
-- depends: hrv_metrics
SELECT subject_id, hrv_category, recovery_status, count(*)::BIGINT AS minutes, avg(rmssd) AS avg_rmssd
FROM hrv_metrics WHERE session_type IN ('AEROBIC', 'ANAEROBIC') GROUP BY ALL
