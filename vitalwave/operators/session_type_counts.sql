-- Distinct subjects and rows per session type over 30 days.
-- depends: all_rows
SELECT session_type, count(DISTINCT subject_id)::BIGINT AS subjects, count(*)::BIGINT AS measurements
FROM all_rows WHERE measurement_timestamp >= TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 30 DAY AND measurement_timestamp <= TIMESTAMP '2025-03-31 00:00:00'
GROUP BY session_type
