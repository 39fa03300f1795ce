-- EDA, temperature and heart rate per session minute.
-- depends: feature_rows
SELECT subject_id, session_id, session_type, date_trunc('minute', measurement_timestamp) AS window_start,
       avg(CASE WHEN signal_type = 'EDA' THEN value END) AS avg_eda,
       avg(CASE WHEN signal_type = 'TEMP' THEN value END) AS avg_temp,
       avg(CASE WHEN signal_type = 'HR' THEN value END) AS avg_hr,
       stddev_samp(CASE WHEN signal_type = 'HR' THEN value END) AS hr_std,
       stddev_samp(CASE WHEN signal_type = 'EDA' THEN value END) AS eda_std,
       max(CASE WHEN signal_type = 'EDA' THEN value END) - min(CASE WHEN signal_type = 'EDA' THEN value END) AS eda_range
FROM feature_rows WHERE signal_type IN ('EDA', 'TEMP', 'HR')
GROUP BY ALL
