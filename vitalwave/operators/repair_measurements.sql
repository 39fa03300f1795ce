-- One row per measurement id: with a value, latest, highest, then the first by its texts.
SELECT measurement_id, subject_id, session_id, measurement_timestamp, signal_type,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, session_type, data_quality_flag
FROM measurements
QUALIFY row_number() OVER (
    PARTITION BY measurement_id
    ORDER BY value IS NULL OR isnan(value), measurement_timestamp DESC, value DESC,
             subject_id NULLS LAST, session_id NULLS LAST, signal_type NULLS LAST, session_type NULLS LAST, data_quality_flag NULLS LAST) = 1
