-- Runs of usable instants of each signal, parted by more than two seconds.
WITH usable AS (
    SELECT m.session_id, m.signal_type, m.measurement_timestamp AS instant, min(m.subject_id) AS subject_id
    FROM measurements m JOIN signal_catalog c ON c.signal_type = m.signal_type
    WHERE c.sample_rate_hz IS NOT NULL AND m.measurement_timestamp >= TIMESTAMP '2010-01-01'
      AND m.value IS NOT NULL AND NOT isnan(m.value)
      AND NOT coalesce(m.value < c.normal_range_min, false) AND NOT coalesce(m.value > c.normal_range_max, false)
    GROUP BY ALL
), marked AS (
    SELECT *, lag(instant) OVER w AS previous, coalesce(instant - lag(instant) OVER w > INTERVAL 2 SECOND, true) AS opens
    FROM usable WINDOW w AS (PARTITION BY session_id, signal_type ORDER BY instant)
), numbered AS (
    SELECT *, sum(opens::BIGINT) OVER (PARTITION BY session_id, signal_type ORDER BY instant) AS k FROM marked
)
SELECT min(subject_id) AS subject_id, session_id, signal_type, k::BIGINT AS stretch_number, min(instant) AS stretch_start, max(instant) AS stretch_end,
       count(*) AS samples,
       (epoch_us(min(instant)) - epoch_us(min(previous) FILTER (WHERE opens))) / 1000000.0::DOUBLE AS gap_before_seconds
FROM numbered GROUP BY session_id, signal_type, k
