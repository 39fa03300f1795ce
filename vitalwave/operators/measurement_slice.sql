-- Heart-rate rows of the study window.
-- depends: all_rows
SELECT a.subject_id, a.session_id, a.signal_type, a.measurement_timestamp, m.value
FROM (SELECT *, row_number() OVER () AS k FROM all_rows) a
JOIN (SELECT value, row_number() OVER () AS k FROM measurements) m ON m.k = a.k
WHERE a.measurement_timestamp >= TIMESTAMP '2025-01-06 00:00:00' AND a.measurement_timestamp < TIMESTAMP '2025-03-31 00:00:00' AND a.signal_type = 'HR'
