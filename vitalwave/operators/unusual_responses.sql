-- Distance of each minute's three responses from their session type's mean.
-- depends: stress_indicators
WITH r AS (
    SELECT subject_id, session_id, session_type, window_start, eda_change_pct AS e, hr_change_pct AS h, temp_delta_celsius AS t
    FROM stress_indicators
    WHERE session_type IS NOT NULL AND eda_change_pct IS NOT NULL AND hr_change_pct IS NOT NULL AND temp_delta_celsius IS NOT NULL
), s AS (
    SELECT session_type, avg(e) AS me, avg(h) AS mh, avg(t) AS mt,
           CASE WHEN min(e) < max(e) THEN stddev_samp(e) END AS se,
           CASE WHEN min(h) < max(h) THEN stddev_samp(h) END AS sh,
           CASE WHEN min(t) < max(t) THEN stddev_samp(t) END AS st,
           CASE WHEN min(e) < max(e) AND min(h) < max(h) THEN corr(e, h) ELSE 0 END AS a,
           CASE WHEN min(e) < max(e) AND min(t) < max(t) THEN corr(e, t) ELSE 0 END AS b,
           CASE WHEN min(h) < max(h) AND min(t) < max(t) THEN corr(h, t) ELSE 0 END AS c
    FROM r GROUP BY session_type
), z AS (
    SELECT r.subject_id, r.session_id, r.session_type, r.window_start, s.a, s.b, s.c,
           coalesce((e - me) / se, 0) AS x, coalesce((h - mh) / sh, 0) AS y, coalesce((t - mt) / st, 0) AS w
    FROM r JOIN s ON s.session_type = r.session_type
), l AS (
    -- Rows of the lower triangular root of the matrix, solved from the top.
    SELECT *, sqrt(1.1::DOUBLE) AS l1, a / sqrt(1.1::DOUBLE) AS l21, b / sqrt(1.1::DOUBLE) AS l31 FROM z
), m AS (
    SELECT *, sqrt(1.1::DOUBLE - l21 * l21) AS l2, x / l1 AS u1 FROM l
), n AS (
    SELECT *, (c - l31 * l21) / l2 AS l32, (y - l21 * u1) / l2 AS u2 FROM m
), o AS (
    SELECT *, (w - l31 * u1 - l32 * u2) / sqrt(1.1::DOUBLE - l31 * l31 - l32 * l32) AS u3 FROM n
)
SELECT subject_id, session_id, session_type, window_start, x AS eda_z, y AS hr_z, w AS temp_z,
       sqrt(u1 * u1 + u2 * u2 + u3 * u3) AS response_distance, sqrt(u1 * u1 + u2 * u2 + u3 * u3) > 3 AS is_unusual
FROM o
