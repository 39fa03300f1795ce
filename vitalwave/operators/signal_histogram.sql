-- Fifty equal-width bins per signal with the signal mean.
-- depends: feature_rows
WITH v AS (SELECT signal_type, value FROM feature_rows WHERE value IS NOT NULL),
b AS (SELECT signal_type, min(value) AS lo, max(value) AS hi, avg(value) AS mu FROM v GROUP BY signal_type),
w AS (SELECT *, (hi - lo) / 50.0::DOUBLE AS width FROM b),
edges AS (
    SELECT signal_type, lo, hi, mu, k::INTEGER AS bin, lo + (k - 1) * width AS bin_low,
           CASE WHEN hi = lo OR k = 50 THEN hi ELSE lo + k * width END AS bin_high
    FROM w, range(1, 51) AS r(k) WHERE hi > lo OR k = 1
)
SELECT e.signal_type, e.bin, e.bin_low, e.bin_high, count(*)::BIGINT AS count, e.mu AS signal_mean
FROM edges e JOIN v ON v.signal_type = e.signal_type AND v.value >= e.bin_low
 AND (v.value < e.bin_high OR e.bin = 50 OR e.hi = e.lo)
GROUP BY ALL
