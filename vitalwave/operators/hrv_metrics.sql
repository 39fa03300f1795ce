-- Minute HRV from paired beats.
-- depends: successive_beats
WITH g AS (
    SELECT subject_id, session_id, session_type, date_trunc('minute', measurement_timestamp) AS window_start,
           count(*)::BIGINT AS beat_count,
           stddev_samp(ibi_ms) AS sdnn,
           sqrt(avg((ibi_ms - prev_ibi_ms) * (ibi_ms - prev_ibi_ms))) AS rmssd,
           count(*) FILTER (WHERE abs(ibi_ms - prev_ibi_ms) > 50) AS n50,
           avg(ibi_ms) AS mean_ibi_ms, min(ibi_ms) AS min_ibi_ms, max(ibi_ms) AS max_ibi_ms
    FROM successive_beats WHERE prev_ibi_ms IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT subject_id, session_id, session_type, window_start, beat_count, sdnn, rmssd,
       100.0::DOUBLE * n50 / beat_count AS pnn50, mean_ibi_ms, 60000.0::DOUBLE / mean_ibi_ms AS avg_hr_bpm,
       min_ibi_ms, max_ibi_ms,
       CASE WHEN sdnn < 20 THEN 'VERY_LOW_HRV' WHEN sdnn < 50 THEN 'LOW_HRV' WHEN sdnn < 100 THEN 'NORMAL_HRV' ELSE 'HIGH_HRV' END AS hrv_category,
       CASE WHEN rmssd < 15 THEN 'POOR_RECOVERY' WHEN rmssd < 30 THEN 'MODERATE_RECOVERY' ELSE 'GOOD_RECOVERY' END AS recovery_status
FROM g
