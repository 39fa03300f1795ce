-- Subjects and mean stress figures per profile type.
-- depends: stress_patterns
SELECT stress_profile_type, count(*)::BIGINT AS subject_count,
       round(avg(avg_stress_index), 3) AS avg_stress,
       round(avg(max_eda_spike) * 100, 1) AS avg_max_eda_increase_pct,
       round(avg(pct_time_stressed), 1) AS avg_pct_time_stressed,
       round(avg(time_to_peak_stress_min), 1) AS avg_time_to_peak_min
FROM stress_patterns GROUP BY stress_profile_type
ORDER BY avg_stress DESC NULLS LAST, stress_profile_type
