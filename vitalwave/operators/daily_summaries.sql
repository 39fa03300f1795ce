-- Rows and mean value per UTC day, subject, session type and signal over 90 days.
-- depends: all_rows
SELECT CAST(measurement_timestamp AS DATE) AS measurement_date, subject_id, session_type, signal_type,
       count(*)::BIGINT AS measurement_count, avg(value) AS avg_value
FROM all_rows
WHERE measurement_timestamp >= TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 90 DAY AND measurement_timestamp <= TIMESTAMP '2025-03-31 00:00:00'
GROUP BY ALL
