-- Totals over the daily usage rows.
-- depends: daily_usage
SELECT sum(queries)::BIGINT AS queries, sum(tib_billed) AS tib_billed, sum(cost) AS cost, avg(cache_hit_rate) AS avg_cache_hit_rate
FROM daily_usage
