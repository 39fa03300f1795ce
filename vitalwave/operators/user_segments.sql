-- Every subject with a segment and recommended features.
-- depends: user_segment_rows
SELECT subject_id, age, gender, bmi, cohort, avg_aerobic_hr, max_aerobic_intensity, total_meps, avg_rmssd,
       pct_low_hrv, avg_stress_level, pct_time_stressed, user_segment, recommended_features
FROM user_segment_rows
