-- The fact table from the start of the study window, with the UTC day.
SELECT measurement_id, subject_id, session_id,
       timezone('UTC', CAST(measurement_timestamp AS TIMESTAMPTZ)) AS measurement_timestamp,
       signal_type, value, session_type, data_quality_flag,
       CAST(timezone('UTC', CAST(measurement_timestamp AS TIMESTAMPTZ)) AS DATE) AS measurement_date
FROM measurements
WHERE timezone('UTC', CAST(measurement_timestamp AS TIMESTAMPTZ)) >= TIMESTAMP '2025-01-06 00:00:00'
