-- Kept beats in ms with the previous kept beat of the session.
-- depends: feature_rows
SELECT subject_id, session_id, session_type, measurement_timestamp, ibi_ms,
       lag(ibi_ms) OVER (PARTITION BY subject_id, session_id ORDER BY measurement_timestamp, ibi_ms) AS prev_ibi_ms
FROM (SELECT subject_id, session_id, session_type, measurement_timestamp, value * 1000 AS ibi_ms
      FROM feature_rows WHERE signal_type = 'IBI') b
WHERE ibi_ms >= 300 AND ibi_ms <= 2000
