-- Recording start, rate and data lines of each signal file.
-- depends: signal_file_parts
SELECT path, start_time, sample_rate, len(data)::BIGINT AS data_lines, coalesce(header_ok, false) AS header_ok
FROM signal_file_parts
