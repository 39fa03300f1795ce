-- Stress index against reported stress, per subject and overall.
-- depends: stress_indicators
WITH pairs AS (
    SELECT s.subject_id, r.rating, s.stress_index
    FROM stress_ratings r JOIN stress_indicators s
      ON s.session_id = r.session_id AND r.rated_at >= s.window_start AND r.rated_at < s.window_start + INTERVAL 1 MINUTE
    WHERE r.rating IS NOT NULL AND s.stress_index IS NOT NULL
)
SELECT subject_id, count(*) AS rating_count, avg(rating) AS avg_rating, avg(stress_index) AS avg_stress_index,
       CASE WHEN min(rating) < max(rating) AND min(stress_index) < max(stress_index) THEN corr(rating, stress_index) END AS correlation
FROM pairs GROUP BY subject_id
UNION ALL
SELECT NULL, count(*), avg(rating), avg(stress_index),
       CASE WHEN min(rating) < max(rating) AND min(stress_index) < max(stress_index) THEN corr(rating, stress_index) END
FROM pairs HAVING count(*) > 0
