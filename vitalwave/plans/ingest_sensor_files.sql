-- Rows an ingest of the delivered files appends to the facts.
-- depends: signal_file_parts, sessions_to_load
WITH ok AS (
    SELECT * FROM signal_file_parts
    WHERE coalesce(header_ok AND (signal_file = 'IBI' OR sample_rate > 0) AND cells_ok, false)
      AND session_id IN (SELECT session_id FROM sessions_to_load)
), l AS (
    SELECT subject_id, session_id, session_type, signal_file, start_time, sample_rate,
           unnest(data) AS line, generate_subscripts(data, 1) - 1 AS i
    FROM ok
), v AS (
    SELECT l.*, a.axis, a.k FROM l
    JOIN (VALUES ('ACC_X', 1), ('ACC_Y', 2), ('ACC_Z', 3), (NULL, 0)) AS a(axis, k)
      ON (l.signal_file = 'ACC') = (a.k > 0)
)
SELECT session_id || '_' || coalesce(axis, signal_file) || '_' || CAST(i AS VARCHAR) AS measurement_id,
       subject_id, session_id,
       CASE WHEN signal_file = 'IBI'
            THEN make_timestamp(epoch_us(start_time) + CAST(round(TRY_CAST(trim(split_part(line, ',', 1)) AS DOUBLE) * 1000000.0) AS BIGINT))
            ELSE make_timestamp(epoch_us(start_time) + CAST(round(i * 1000000.0::DOUBLE / sample_rate) AS BIGINT)) END AS measurement_timestamp,
       coalesce(axis, signal_file) AS signal_type,
       CASE WHEN signal_file = 'ACC' THEN TRY_CAST(trim(split_part(line, ',', k)) AS DOUBLE) / 64.0::DOUBLE
            WHEN signal_file = 'IBI' THEN TRY_CAST(trim(split_part(line, ',', 2)) AS DOUBLE)
            ELSE TRY_CAST(trim(split_part(line, ',', 1)) AS DOUBLE) END AS value,
       session_type, 'VALID' AS data_quality_flag
FROM v
