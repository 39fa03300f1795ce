-- Heart rate and EDA at the identical session instant.
-- depends: all_rows
WITH r AS (
    SELECT a.session_id, a.measurement_timestamp, a.signal_type, m.value
    FROM (SELECT *, row_number() OVER () AS k FROM all_rows) a
    JOIN (SELECT value, row_number() OVER () AS k FROM measurements) m ON m.k = a.k
    WHERE a.measurement_timestamp >= TIMESTAMP '2010-01-01 00:00:00'
)
SELECT x.session_id, x.measurement_timestamp, x.value AS value_a, y.value AS value_b
FROM r x JOIN r y ON x.session_id = y.session_id AND x.measurement_timestamp = y.measurement_timestamp
WHERE x.signal_type = 'HR' AND y.signal_type = 'EDA'
