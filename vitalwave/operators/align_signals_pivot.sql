-- Heart rate, EDA and temperature side by side per session instant.
-- depends: all_rows
SELECT session_id, measurement_timestamp,
       max(CASE WHEN signal_type = 'HR' THEN value END) AS hr,
       max(CASE WHEN signal_type = 'EDA' THEN value END) AS eda,
       max(CASE WHEN signal_type = 'TEMP' THEN value END) AS temp
FROM all_rows
WHERE measurement_timestamp >= TIMESTAMP '2010-01-01 00:00:00' AND signal_type IN ('HR', 'EDA', 'TEMP')
GROUP BY session_id, measurement_timestamp
