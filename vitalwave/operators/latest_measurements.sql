-- The 100 newest rows since 2010.
-- depends: all_rows
SELECT a.subject_id, a.session_id, a.signal_type, a.measurement_timestamp, m.value, a.measurement_id
FROM (SELECT *, row_number() OVER () AS k FROM all_rows) a
JOIN (SELECT value, row_number() OVER () AS k FROM measurements) m ON m.k = a.k
WHERE a.measurement_timestamp >= TIMESTAMP '2010-01-01 00:00:00'
ORDER BY a.measurement_timestamp DESC, a.measurement_id, a.subject_id, a.session_id, a.signal_type, m.value, a.session_type, a.data_quality_flag
LIMIT 100
