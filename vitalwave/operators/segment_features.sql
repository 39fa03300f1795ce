-- Users per segment and recommendation string.
-- depends: user_segment_rows
SELECT user_segment, recommended_features, count(*)::BIGINT AS users FROM user_segment_rows GROUP BY ALL
