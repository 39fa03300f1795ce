-- Button presses numbered in file order with time since the first.
-- depends: file_lines
WITH l AS (
    SELECT session_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS pos
    FROM file_lines WHERE signal_file = 'tags'
), p AS (
    SELECT session_id, pos,
           coalesce(
               CASE WHEN regexp_full_match(trim(line), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                    THEN make_timestamp(CAST(round(CAST(trim(line) AS DECIMAL(24, 6)) * 1000000) AS BIGINT)) END,
               try_strptime(trim(line), '%Y-%m-%d %H:%M:%S')) AS tag_time
    FROM l
), k AS (
    SELECT session_id, tag_time, row_number() OVER (PARTITION BY session_id ORDER BY pos) AS event_number,
           min(tag_time) OVER (PARTITION BY session_id) AS first_tag
    FROM p WHERE tag_time IS NOT NULL
)
SELECT session_id, event_number::BIGINT AS event_number, tag_time,
       (epoch_us(tag_time) - epoch_us(first_tag)) / 1000000.0::DOUBLE AS seconds_since_first,
       (epoch_us(tag_time) - epoch_us(first_tag)) / 1000000.0::DOUBLE / 60.0::DOUBLE AS minutes_since_first
FROM k
