-- Count, mean, sd, exact quartiles and range of age.
-- depends: prepare_subjects
SELECT count(age)::BIGINT AS count, avg(age) AS mean, stddev_samp(age) AS sd, min(age) AS min,
       quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3, max(age) AS max
FROM prepare_subjects
