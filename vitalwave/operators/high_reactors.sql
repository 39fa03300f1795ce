-- HIGH_REACTOR subjects, highest peak first.
-- depends: stress_patterns
SELECT subject_id, max_stress_index, pct_time_stressed FROM stress_patterns
WHERE stress_profile_type = 'HIGH_REACTOR' ORDER BY max_stress_index DESC, subject_id
