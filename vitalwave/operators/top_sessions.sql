-- The ten best-scoring sessions.
-- depends: session_performance
SELECT subject_id, session_id, session_type, session_date, performance_score, total_meps, max_hr_pct
FROM session_performance WHERE performance_score IS NOT NULL
ORDER BY performance_score DESC, session_id LIMIT 10
