-- Minutes scored against the subject's baseline.
-- depends: signal_minutes, subject_baselines
WITH c AS (
    SELECT mi.*,
           (mi.avg_eda - b.baseline_eda) / NULLIF(b.baseline_eda, 0) AS e,
           (mi.avg_hr - b.baseline_hr) / NULLIF(b.baseline_hr, 0) AS h,
           mi.avg_temp - b.baseline_temp AS t
    FROM signal_minutes mi JOIN subject_baselines b ON b.subject_id = mi.subject_id
)
SELECT subject_id, session_id, session_type, window_start, avg_eda, avg_temp, avg_hr, hr_std,
       e AS eda_change_pct, h AS hr_change_pct, t AS temp_delta_celsius,
       0.4::DOUBLE * e + 0.3::DOUBLE * h + 0.2::DOUBLE * t / 2.0::DOUBLE + 0.1::DOUBLE * (1.0::DOUBLE - hr_std / 100.0::DOUBLE) AS stress_index,
       CASE WHEN e > 0.2 OR h > 0.15 THEN 'STRESSED' ELSE 'CALM' END AS stress_state
FROM c
