-- Protocol cohorts compared on coverage, session length, stress and HRV.
-- depends: feature_rows, prepare_subjects, stress_indicators, hrv_metrics
WITH ps AS (
    SELECT f.session_id, f.subject_id, p.cohort, count(*) AS n,
           count(*) FILTER (WHERE f.signal_type = 'HR') AS n_hr,
           count(*) FILTER (WHERE f.signal_type = 'EDA') AS n_eda,
           date_sub('minute', min(f.measurement_timestamp), max(f.measurement_timestamp)) AS mins
    FROM feature_rows f JOIN prepare_subjects p ON p.subject_id = f.subject_id
    GROUP BY f.session_id, f.subject_id, p.cohort
), c AS (
    SELECT cohort, count(DISTINCT subject_id)::BIGINT AS unique_subjects, count(DISTINCT session_id)::BIGINT AS total_sessions,
           sum(n)::DOUBLE AS n, sum(n * mins)::DOUBLE AS nm, sum(n_hr)::DOUBLE AS n_hr, sum(n_eda)::DOUBLE AS n_eda
    FROM ps GROUP BY cohort
), st AS (
    SELECT p.cohort, avg(stress_index) AS ai, stddev_samp(stress_index) AS sd, avg(eda_change_pct) AS er, avg(hr_change_pct) AS hr
    FROM stress_indicators s JOIN prepare_subjects p ON p.subject_id = s.subject_id GROUP BY p.cohort
), hv AS (
    SELECT p.cohort, avg(rmssd) AS r, avg(sdnn) AS s,
           count(*) FILTER (WHERE recovery_status = 'GOOD_RECOVERY')::DOUBLE / count(*) AS g
    FROM hrv_metrics h JOIN prepare_subjects p ON p.subject_id = h.subject_id GROUP BY p.cohort
)
SELECT c.cohort, CASE WHEN c.cohort = 'V2' THEN 'IMPROVED_PROTOCOL' ELSE 'ORIGINAL_PROTOCOL' END AS protocol_version,
       unique_subjects, total_sessions,
       round(n / unique_subjects, 0) AS avg_measurements_per_subject,
       round(nm / n, 1) AS avg_session_duration_min,
       round(100 * n_hr / n, 1) AS hr_coverage_pct,
       round(100 * n_eda / n, 1) AS eda_coverage_pct,
       round(ai, 1) AS avg_stress_index, round(sd, 3) AS stress_variability,
       round(100 * er, 1) AS avg_eda_response_pct, round(100 * hr, 1) AS avg_hr_response_pct,
       round(r, 1) AS avg_rmssd, round(s, 1) AS avg_sdnn, round(100 * g, 1) AS pct_good_recovery
FROM c LEFT JOIN st ON st.cohort = c.cohort LEFT JOIN hv ON hv.cohort = c.cohort
