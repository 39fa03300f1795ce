-- The ten most stressed minutes.
-- depends: stress_indicators
SELECT subject_id, session_id, window_start, stress_index, eda_change_pct, hr_change_pct FROM stress_indicators
WHERE stress_state = 'STRESSED' AND stress_index IS NOT NULL
ORDER BY stress_index DESC, session_id, window_start LIMIT 10
