-- Stress response profile per subject.
-- depends: stress_timeline, prepare_subjects
WITH t AS (
    SELECT *, max(stress_index) OVER (PARTITION BY subject_id) AS subject_max FROM stress_timeline
), g AS (
    SELECT subject_id,
           avg(stress_index) AS avg_stress_index, max(stress_index) AS max_stress_index,
           stddev_samp(stress_index) AS stress_variability,
           max(eda_change_pct) AS max_eda_spike, max(hr_change_pct) AS max_hr_spike, max(temp_delta_celsius) AS max_temp_rise,
           min(CASE WHEN stress_index = subject_max THEN minutes_into_session END) AS time_to_peak_stress_min,
           max(CASE WHEN minutes_into_session <= 5 THEN stress_index END) AS early_stress_response,
           avg(CASE WHEN session_phase = 'LATE' THEN stress_index END) AS late_session_stress,
           100.0::DOUBLE * count(*) FILTER (WHERE stress_state = 'STRESSED') / count(*) AS pct_time_stressed
    FROM t GROUP BY subject_id
)
SELECT g.*, p.age, p.gender, p.cohort,
       CASE WHEN early_stress_response > 0.5 THEN 'FAST_REACTOR'
            WHEN max_stress_index > 0.7 THEN 'HIGH_REACTOR'
            WHEN stress_variability > 0.3 THEN 'VARIABLE_REACTOR'
            WHEN late_session_stress < 0.7 * avg_stress_index THEN 'GOOD_RECOVERER'
            ELSE 'MODERATE_REACTOR' END AS stress_profile_type
FROM g JOIN prepare_subjects p ON p.subject_id = g.subject_id
