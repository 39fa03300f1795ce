-- Every stored sample with UTC wall-clock time and NaN turned into NULL.
SELECT measurement_id, subject_id, session_id,
       timezone('UTC', CAST(measurement_timestamp AS TIMESTAMPTZ)) AS measurement_timestamp,
       signal_type,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       session_type, data_quality_flag
FROM measurements
