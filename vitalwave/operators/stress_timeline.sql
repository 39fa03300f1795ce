-- STRESS-session minutes on a session clock.
-- depends: stress_indicators
WITH s AS (
    SELECT *, min(window_start) OVER (PARTITION BY session_id) AS first_minute
    FROM stress_indicators WHERE session_type = 'STRESS'
)
SELECT subject_id, session_id, window_start, stress_index, stress_state, eda_change_pct, hr_change_pct, temp_delta_celsius,
       date_sub('minute', first_minute, window_start) AS minutes_into_session,
       CASE WHEN date_sub('minute', first_minute, window_start) < 10 THEN 'EARLY'
            WHEN date_sub('minute', first_minute, window_start) < 20 THEN 'MIDDLE' ELSE 'LATE' END AS session_phase
FROM s
