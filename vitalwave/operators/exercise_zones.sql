-- Exercise heart-rate samples classified by zone.
-- depends: feature_rows, prepare_subjects
WITH z AS (
    SELECT f.subject_id, f.session_id, f.session_type, f.measurement_timestamp, f.value AS current_hr, p.age,
           220 - p.age AS estimated_max_hr,
           f.value / NULLIF(220 - p.age, 0) AS r,
           100.0::DOUBLE * f.value / NULLIF(220 - p.age, 0) AS hr_percentage
    FROM feature_rows f JOIN prepare_subjects p ON p.subject_id = f.subject_id
    WHERE f.signal_type = 'HR' AND f.session_type IN ('AEROBIC', 'ANAEROBIC') AND f.value >= 40 AND f.value <= 220
)
SELECT subject_id, session_id, session_type, measurement_timestamp, current_hr, age, estimated_max_hr, hr_percentage,
       CASE WHEN r < 0.5 THEN 'ZONE_0_RECOVERY' WHEN r < 0.6 THEN 'ZONE_1_EASY' WHEN r < 0.7 THEN 'ZONE_2_MODERATE'
            WHEN r < 0.8 THEN 'ZONE_3_HARD' WHEN r < 0.9 THEN 'ZONE_4_VERY_HARD' ELSE 'ZONE_5_MAXIMUM' END AS training_zone,
       (CASE WHEN r < 0.5 THEN 1 WHEN r < 0.6 THEN 2 WHEN r < 0.7 THEN 3 WHEN r < 0.8 THEN 4 WHEN r < 0.9 THEN 5 ELSE 6 END)::INTEGER AS effort_points_per_minute,
       CASE WHEN hr_percentage < 70 THEN 'AEROBIC_LOW' WHEN hr_percentage < 85 THEN 'AEROBIC_MODERATE'
            WHEN hr_percentage < 90 THEN 'AEROBIC_HIGH' ELSE 'ANAEROBIC' END AS metabolic_zone
FROM z
