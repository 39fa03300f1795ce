-- Every subject with its segment, recommendations and recovery share.
-- depends: prepare_subjects, subject_profiles
SELECT p.subject_id, p.age, p.gender, p.bmi, p.cohort,
       coalesce(avg_aerobic_hr, 0) AS avg_aerobic_hr, coalesce(max_aerobic_intensity, 0) AS max_aerobic_intensity,
       coalesce(total_meps, 0) AS total_meps, coalesce(avg_rmssd, 0) AS avg_rmssd, coalesce(pct_low_hrv, 0) AS pct_low_hrv,
       coalesce(avg_stress_level, 0) AS avg_stress_level, coalesce(pct_time_stressed, 0) AS pct_time_stressed,
       CASE WHEN max_aerobic_intensity > 85 AND avg_rmssd > 30 THEN 'ATHLETE'
            WHEN pct_low_hrv > 0.5 OR avg_rmssd < 20 THEN 'RECOVERY_FOCUSED'
            WHEN avg_stress_level > 0.5 OR pct_time_stressed > 0.6 THEN 'STRESS_MANAGEMENT'
            WHEN avg_aerobic_hr < 140 AND total_meps < 100 THEN 'BEGINNER'
            WHEN total_aerobic_minutes > 20 THEN 'ACTIVE'
            ELSE 'CASUAL' END AS user_segment,
       concat_ws(', ',
           CASE WHEN avg_stress_level > 0.4 THEN 'Stress Tracking' END,
           CASE WHEN avg_rmssd < 25 THEN 'Recovery Coach' END,
           CASE WHEN total_meps > 200 THEN 'Performance Analytics' END,
           CASE WHEN avg_aerobic_hr < 120 THEN 'Beginner Programs' END,
           CASE WHEN pct_low_hrv > 0.3 THEN 'HRV Training' END) AS recommended_features,
       coalesce(pct_good_recovery, 0) AS pct_good_recovery
FROM prepare_subjects p LEFT JOIN subject_profiles s ON s.subject_id = p.subject_id
