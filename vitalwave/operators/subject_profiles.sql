-- Exercise, HRV and stress rollups per subject.
-- depends: session_zone_summary, hrv_metrics, stress_indicators
WITH z AS (
    SELECT subject_id,
           avg(CASE WHEN session_type = 'AEROBIC' THEN avg_hr_in_zone END) AS avg_aerobic_hr,
           max(CASE WHEN session_type = 'AEROBIC' THEN avg_hr_pct_in_zone END) AS max_aerobic_intensity,
           sum(CASE WHEN session_type = 'AEROBIC' THEN minutes_in_zone END) AS total_aerobic_minutes,
           avg(CASE WHEN session_type = 'ANAEROBIC' THEN avg_hr_in_zone END) AS avg_anaerobic_hr,
           max(CASE WHEN session_type = 'ANAEROBIC' THEN avg_hr_pct_in_zone END) AS max_anaerobic_intensity,
           sum(CASE WHEN session_type = 'ANAEROBIC' THEN minutes_in_zone END) AS total_anaerobic_minutes,
           sum(total_effort_points) AS total_meps
    FROM session_zone_summary GROUP BY subject_id
), h AS (
    SELECT subject_id, avg(rmssd) AS avg_rmssd, avg(sdnn) AS avg_sdnn,
           avg(CASE WHEN recovery_status = 'GOOD_RECOVERY' THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_good_recovery,
           avg(CASE WHEN hrv_category IN ('LOW_HRV', 'VERY_LOW_HRV') THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_low_hrv
    FROM hrv_metrics GROUP BY subject_id
), s AS (
    SELECT subject_id, avg(stress_index) AS avg_stress_level,
           avg(CASE WHEN stress_state = 'STRESSED' THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_time_stressed
    FROM stress_indicators WHERE session_type = 'STRESS' GROUP BY subject_id
), ids AS (
    SELECT subject_id FROM z UNION SELECT subject_id FROM h UNION SELECT subject_id FROM s
)
SELECT ids.subject_id, avg_aerobic_hr, max_aerobic_intensity, total_aerobic_minutes, avg_anaerobic_hr,
       max_anaerobic_intensity, total_anaerobic_minutes, total_meps, avg_rmssd, avg_sdnn, pct_good_recovery,
       pct_low_hrv, avg_stress_level, pct_time_stressed
FROM ids LEFT JOIN z ON z.subject_id = ids.subject_id LEFT JOIN h ON h.subject_id = ids.subject_id
LEFT JOIN s ON s.subject_id = ids.subject_id
