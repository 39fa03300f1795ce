-- Month-to-date select spend against a 1 TiB budget.
-- depends: jobs_utc
WITH m AS (
    SELECT coalesce(sum(total_bytes_billed) / 1099511627776.0::DOUBLE, 0.0) AS tib_billed, count(*)::BIGINT AS queries
    FROM jobs_utc
    WHERE job_type = 'QUERY' AND statement_type = 'SELECT'
      AND creation_time >= date_trunc('month', TIMESTAMP '2025-03-31 00:00:00') AND creation_time <= TIMESTAMP '2025-03-31 00:00:00'
)
SELECT tib_billed, tib_billed * 6.25::DOUBLE AS cost, queries, tib_billed / 1.0::DOUBLE AS share_used,
       1.0::DOUBLE - tib_billed AS remaining_tib,
       CASE WHEN tib_billed >= 1.0 THEN 'ALERT' WHEN tib_billed >= 0.8 THEN 'WARNING' ELSE 'HEALTHY' END AS status
FROM m
