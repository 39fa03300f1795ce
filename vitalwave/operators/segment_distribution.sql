-- Size and profile of each segment, largest first.
-- depends: user_segment_rows
SELECT user_segment, count(*)::BIGINT AS users, round(avg(age), 1) AS avg_age, round(avg(total_meps), 1) AS avg_meps,
       round(avg(avg_stress_level), 2) AS avg_stress, round(100 * avg(pct_good_recovery), 1) AS pct_good_recovery
FROM user_segment_rows GROUP BY user_segment ORDER BY users DESC, user_segment
