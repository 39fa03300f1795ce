-- Per-session performance card with a score.
-- depends: build_sessions, prepare_subjects, feature_rows, session_zone_summary, stress_indicators, hrv_metrics
WITH hr AS (
    SELECT session_id, avg(value) AS a, max(value) AS mx, stddev_samp(value) AS sd
    FROM feature_rows WHERE signal_type = 'HR' GROUP BY session_id
), z AS (
    SELECT session_id, sum(total_effort_points) AS meps, sum(minutes_in_zone) AS active,
           sum(CASE WHEN training_zone = 'ZONE_5_MAXIMUM' THEN minutes_in_zone END) AS z5
    FROM session_zone_summary GROUP BY session_id
), st AS (
    SELECT session_id, avg(stress_index) AS ai, max(stress_index) AS pi,
           100.0::DOUBLE * count(*) FILTER (WHERE stress_state = 'STRESSED') / count(*) AS ps
    FROM stress_indicators GROUP BY session_id
), hv AS (
    SELECT session_id, avg(rmssd) AS r, avg(sdnn) AS s FROM hrv_metrics GROUP BY session_id
), j AS (
    SELECT b.subject_id, b.session_id, b.session_type, b.session_date, b.duration_minutes, p.age, p.gender,
           220 - p.age AS estimated_max_hr, hr.a, hr.mx, hr.sd,
           100.0::DOUBLE * hr.mx / NULLIF(220 - p.age, 0) AS mxp,
           coalesce(z.meps, 0) AS meps, coalesce(z.active, 0) AS active, coalesce(z.z5, 0) AS z5,
           st.ai, st.pi, st.ps, hv.r, hv.s
    FROM build_sessions b JOIN prepare_subjects p ON p.subject_id = b.subject_id
    LEFT JOIN hr ON hr.session_id = b.session_id LEFT JOIN z ON z.session_id = b.session_id
    LEFT JOIN st ON st.session_id = b.session_id LEFT JOIN hv ON hv.session_id = b.session_id
)
SELECT subject_id, session_id, session_type, session_date, duration_minutes, age, gender, estimated_max_hr,
       round(a, 1) AS avg_hr, round(mx, 1) AS max_hr, round(mxp, 1) AS max_hr_pct, round(sd, 1) AS hr_variability,
       meps AS total_meps, active AS active_minutes, z5 AS max_zone_minutes,
       round(ai, 3) AS avg_stress_index, round(pi, 3) AS peak_stress_index, round(ps, 1) AS pct_time_stressed,
       round(r, 1) AS avg_rmssd, round(s, 1) AS avg_sdnn,
       round(CASE WHEN session_type IN ('AEROBIC', 'ANAEROBIC') THEN
                       CASE WHEN mxp IS NOT NULL THEN least(100.0::DOUBLE, meps / 2 + mxp / 2) END
                  WHEN session_type = 'STRESS' THEN 100 - 100 * coalesce(ai, 0) END, 1) AS performance_score
FROM j
