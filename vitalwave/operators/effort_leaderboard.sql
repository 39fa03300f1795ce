-- Lifetime effort points per subject.
-- depends: session_performance
SELECT subject_id, sum(total_meps) AS lifetime_meps, count(*)::BIGINT AS sessions FROM session_performance
GROUP BY subject_id ORDER BY lifetime_meps DESC, subject_id
