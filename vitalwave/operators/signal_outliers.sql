-- Samples flagged when more than 3 sd from their signal's mean.
-- depends: feature_rows, signal_stats
SELECT f.measurement_id, f.subject_id, f.session_id, f.signal_type, f.measurement_timestamp, f.value,
       CASE WHEN abs(f.value - s.mu) > 3 * s.sd THEN 1 ELSE 0 END::INTEGER AS is_outlier
FROM feature_rows f LEFT JOIN signal_stats s USING (signal_type)
