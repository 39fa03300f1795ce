-- Time to 50 % recovery predicted from the peak, by a straight line per session type.
-- depends: recovery_time, exercise_peaks
WITH points AS (
    SELECT r.subject_id, r.session_id, r.session_type, p.peak_hr_pct AS x, r.time_to_50pct_recovery_min AS y
    FROM recovery_time r JOIN exercise_peaks p
      ON p.subject_id = r.subject_id AND p.session_id = r.session_id AND p.session_type = r.session_type
), fits AS (
    SELECT session_type, count(*) AS n, avg(y) AS mean_y, avg(x) AS mean_x,
           CASE WHEN min(x) < max(x) THEN covar_pop(y, x) / var_pop(x) ELSE 0 END AS slope
    FROM points WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY session_type
)
SELECT p.subject_id, p.session_id, p.session_type, p.x AS peak_hr_pct, p.y AS actual_min,
       f.mean_y + f.slope * (p.x - f.mean_x) AS predicted_min, coalesce(f.n, 0) AS sessions_fitted
FROM points p LEFT JOIN fits f ON f.session_type = p.session_type
