-- Rate, samples, implied minutes and statistics per session and signal.
-- depends: feature_rows
SELECT f.session_id, f.signal_type, c.sample_rate_hz, count(*)::BIGINT AS samples,
       count(*) / c.sample_rate_hz / 60.0::DOUBLE AS duration_min,
       avg(f.value) AS mean, stddev_samp(f.value) AS sd, min(f.value) AS min, max(f.value) AS max
FROM feature_rows f LEFT JOIN signal_catalog c ON c.signal_type = f.signal_type
GROUP BY f.session_id, f.signal_type, c.sample_rate_hz
