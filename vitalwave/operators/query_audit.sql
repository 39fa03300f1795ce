-- The 20 costliest finished, error-free selects of the last 7 days.
-- depends: jobs_utc
SELECT job_id, user_email, total_slot_ms / 1000.0::DOUBLE AS slot_seconds,
       total_bytes_processed / 1073741824.0::DOUBLE AS gib_processed,
       total_bytes_billed / 1073741824.0::DOUBLE AS gib_billed,
       total_bytes_billed / 1099511627776.0::DOUBLE * 6.25::DOUBLE AS cost,
       (epoch_us(end_time) - epoch_us(start_time)) / 1000000.0::DOUBLE AS elapsed_seconds,
       CAST(total_bytes_billed AS DOUBLE) / NULLIF(CAST(total_bytes_processed AS DOUBLE), 0) AS billed_ratio,
       cache_hit,
       CASE WHEN total_bytes_billed > 1099511627776 THEN 'EXPENSIVE' WHEN total_bytes_billed > 107374182400 THEN 'MODERATE'
            ELSE 'EFFICIENT' END AS cost_flag
FROM jobs_utc
WHERE creation_time >= TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 7 DAY AND state = 'DONE' AND error_result IS NULL
  AND statement_type = 'SELECT' AND job_type = 'QUERY'
ORDER BY total_bytes_billed DESC NULLS LAST, job_id LIMIT 20
