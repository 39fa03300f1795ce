-- Single-column files with an unreadable header, timed from the study start.
-- depends: file_lines
WITH f AS (
    SELECT session_id, signal_file,
           CASE signal_file WHEN 'BVP' THEN 64.0 WHEN 'EDA' THEN 4.0 WHEN 'TEMP' THEN 4.0 WHEN 'HR' THEN 1.0 END::DOUBLE AS rate,
           list_filter(list_transform(lines, lambda x: TRY_CAST(trim(split_part(x, ',', 1)) AS DOUBLE)), lambda v: v IS NOT NULL) AS vals,
           trim(split_part(lines[1], ',', 1)) AS c1
    FROM file_lines WHERE signal_file IN ('BVP', 'EDA', 'TEMP', 'HR') AND len(lines) > 0
), bad AS (
    SELECT * FROM f
    WHERE NOT regexp_full_match(c1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND try_strptime(c1, '%Y-%m-%d %H:%M:%S') IS NULL
), l AS (SELECT session_id, signal_file, rate, unnest(vals) AS value, generate_subscripts(vals, 1) - 1 AS i FROM bad)
SELECT session_id || '_' || signal_file || '_' || CAST(i AS VARCHAR) AS measurement_id, session_id, signal_file AS signal_type,
       make_timestamp(epoch_us(TIMESTAMP '2025-01-06 00:00:00') + CAST(round(i * 1000000.0::DOUBLE / rate) AS BIGINT)) AS measurement_timestamp,
       value
FROM l
