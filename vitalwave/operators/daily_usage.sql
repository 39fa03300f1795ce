-- Selects per day over 30 days, newest first.
-- depends: jobs_utc
SELECT CAST(creation_time AS DATE) AS day, count(*)::BIGINT AS queries,
       sum(total_bytes_billed) / 1099511627776.0::DOUBLE AS tib_billed,
       sum(total_bytes_billed) / 1099511627776.0::DOUBLE * 6.25::DOUBLE AS cost,
       avg(total_bytes_processed / 1073741824.0::DOUBLE) AS avg_gib_processed,
       count(*) FILTER (WHERE cache_hit)::DOUBLE / count(*) AS cache_hit_rate
FROM jobs_utc
WHERE job_type = 'QUERY' AND statement_type = 'SELECT'
  AND creation_time >= TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 30 DAY AND creation_time <= TIMESTAMP '2025-03-31 00:00:00'
GROUP BY CAST(creation_time AS DATE) ORDER BY day DESC
