-- Header, data lines and validity of each signal file.
-- depends: file_lines
WITH h AS (
    SELECT *, trim(split_part(lines[1], ',', 1)) AS c1, trim(split_part(lines[2], ',', 1)) AS c2
    FROM file_lines WHERE signal_file IN ('BVP', 'EDA', 'TEMP', 'ACC', 'HR', 'IBI')
), t AS (
    SELECT *,
           coalesce(
               CASE WHEN regexp_full_match(c1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                    THEN make_timestamp(CAST(round(CAST(c1 AS DECIMAL(24, 6)) * 1000000) AS BIGINT)) END,
               try_strptime(c1, '%Y-%m-%d %H:%M:%S')) AS start_time,
           CASE WHEN signal_file <> 'IBI' THEN TRY_CAST(c2 AS DOUBLE) END AS sample_rate,
           CASE WHEN signal_file = 'IBI' THEN lines[2:] ELSE lines[3:] END AS data
    FROM h
)
SELECT *,
       start_time IS NOT NULL AND (signal_file = 'IBI' OR sample_rate IS NOT NULL) AS header_ok,
       len(list_filter(data, lambda x:
           TRY_CAST(trim(split_part(x, ',', 1)) AS DOUBLE) IS NULL
           OR (signal_file IN ('ACC', 'IBI') AND TRY_CAST(trim(split_part(x, ',', 2)) AS DOUBLE) IS NULL)
           OR (signal_file = 'ACC' AND TRY_CAST(trim(split_part(x, ',', 3)) AS DOUBLE) IS NULL))) = 0 AS cells_ok
FROM t
