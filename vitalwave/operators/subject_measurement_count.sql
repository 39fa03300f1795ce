-- The pilot wearer's rows overall and in the last 7 days.
-- depends: all_rows
SELECT 'S000' AS subject_id,
       count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE measurement_timestamp >= TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 7 DAY AND measurement_timestamp <= TIMESTAMP '2025-03-31 00:00:00')::BIGINT AS recent_rows
FROM all_rows WHERE subject_id = 'S000' AND measurement_timestamp >= TIMESTAMP '2010-01-01 00:00:00'
