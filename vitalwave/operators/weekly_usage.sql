-- GiB billed per Sunday-based week over 90 days, newest first.
-- depends: jobs_utc
SELECT CAST(creation_time AS DATE) - CAST(dayofweek(CAST(creation_time AS DATE)) AS INTEGER) AS week_start,
       coalesce(sum(total_bytes_billed) / 1073741824.0::DOUBLE, 0.0) AS gib_billed, count(*)::BIGINT AS jobs
FROM jobs_utc WHERE creation_time >= TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 90 DAY
GROUP BY 1 ORDER BY week_start DESC
