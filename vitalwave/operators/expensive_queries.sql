-- The ten largest jobs by billed bytes over 7 days.
-- depends: jobs_utc
SELECT job_id, user_email, job_type, statement_type, total_bytes_billed / 1073741824.0::DOUBLE AS gib_billed, creation_time
FROM jobs_utc WHERE creation_time >= TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 7 DAY AND total_bytes_billed IS NOT NULL
ORDER BY total_bytes_billed DESC, job_id LIMIT 10
