-- Each stored row checked against the fact table's rules.
-- depends: all_rows
WITH r AS (
    SELECT *, CASE
        WHEN measurement_id IS NULL OR trim(measurement_id) = '' THEN 'missing measurement_id'
        WHEN subject_id IS NULL OR trim(subject_id) = '' THEN 'missing subject_id'
        WHEN session_id IS NULL OR trim(session_id) = '' THEN 'missing session_id'
        WHEN measurement_timestamp IS NULL THEN 'missing measurement_timestamp'
        WHEN signal_type IS NULL OR trim(signal_type) = '' THEN 'missing signal_type'
        WHEN signal_type NOT IN ('BVP', 'EDA', 'TEMP', 'ACC_X', 'ACC_Y', 'ACC_Z', 'HR', 'IBI') THEN 'bad signal_type'
        WHEN session_type IS NOT NULL AND session_type NOT IN ('STRESS', 'AEROBIC', 'ANAEROBIC') THEN 'bad session_type'
        END AS reason
    FROM all_rows
)
SELECT measurement_id, subject_id, session_id, measurement_timestamp, signal_type, value, session_type, data_quality_flag,
       reason IS NULL AS valid, reason
FROM r
