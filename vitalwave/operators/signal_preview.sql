-- The first ten seconds of every signal of every session.
-- depends: feature_rows
WITH t AS (SELECT *, min(measurement_timestamp) OVER (PARTITION BY session_id, signal_type) AS t0 FROM feature_rows)
SELECT session_id, signal_type, measurement_timestamp, (epoch_us(measurement_timestamp) - epoch_us(t0)) / 1000000.0::DOUBLE AS seconds_from_start, value
FROM t WHERE epoch_us(measurement_timestamp) - epoch_us(t0) < 10000000
