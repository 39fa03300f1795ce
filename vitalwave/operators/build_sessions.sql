-- One session row per session id over all its samples.
-- depends: all_rows, issue_rows
SELECT s.session_id, s.subject_id, s.session_type,
       CASE WHEN starts_with(s.subject_id, 'S') THEN 'V1' ELSE 'V2' END AS protocol_version,
       CAST(s.st AS DATE) AS session_date,
       s.st AS session_start_time, s.en AS session_end_time,
       (epoch_us(s.en) - epoch_us(s.st)) / 60000000.0::DOUBLE AS duration_minutes,
       CASE WHEN i.issue IN ('incomplete_procedure', 'duplicated_data', 'split_data') THEN i.issue END AS data_quality_notes
FROM (SELECT session_id, min(subject_id) AS subject_id, min(session_type) AS session_type,
             min(measurement_timestamp) AS st, max(measurement_timestamp) AS en
      FROM all_rows GROUP BY session_id) s
LEFT JOIN issue_rows i ON i.subject_id = s.subject_id AND i.session_type = s.session_type
