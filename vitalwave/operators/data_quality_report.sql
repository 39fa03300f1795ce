-- Quality per subject, session type and signal.
-- depends: feature_rows, signal_stats
WITH g AS (
    SELECT f.subject_id, f.session_type, f.signal_type,
           count(*)::BIGINT AS total_measurements,
           count(DISTINCT CAST(f.measurement_timestamp AS DATE))::BIGINT AS days_recorded,
           min(f.measurement_timestamp) AS first_measurement,
           max(f.measurement_timestamp) AS last_measurement,
           avg(f.value) AS avg_value, stddev_samp(f.value) AS stddev_value,
           min(f.value) AS min_value, max(f.value) AS max_value,
           count(*) FILTER (WHERE f.value IS NULL)::BIGINT AS null_count,
           count(*) FILTER (WHERE abs(f.value - s.mu) > 3 * s.sd)::BIGINT AS outlier_count
    FROM feature_rows f LEFT JOIN signal_stats s USING (signal_type)
    GROUP BY f.subject_id, f.session_type, f.signal_type
), d AS (
    SELECT g.*, date_sub('second', first_measurement, last_measurement) / 60.0::DOUBLE AS duration_minutes,
           c.sample_rate_hz AS rate
    FROM g LEFT JOIN signal_catalog c USING (signal_type)
), e AS (
    SELECT d.*, CASE WHEN signal_type <> 'IBI' THEN duration_minutes * 60 * rate END AS expected_sample_count FROM d
)
SELECT subject_id, session_type, signal_type, total_measurements, days_recorded, first_measurement, last_measurement,
       duration_minutes, avg_value, stddev_value, min_value, max_value, null_count, outlier_count,
       round(100.0::DOUBLE * outlier_count / total_measurements, 2) AS outlier_percentage,
       round(100.0::DOUBLE * null_count / total_measurements, 2) AS null_percentage,
       expected_sample_count,
       round(100.0::DOUBLE * total_measurements / NULLIF(expected_sample_count, 0), 2) AS data_completeness_pct
FROM e
