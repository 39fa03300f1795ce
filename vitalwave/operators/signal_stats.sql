-- Mean and sample sd of each signal over all subjects.
-- depends: feature_rows
SELECT signal_type, avg(value) AS mu, stddev_samp(value) AS sd FROM feature_rows GROUP BY signal_type
