-- The whole segmentation job returns the segment distribution.
-- depends: segment_distribution
SELECT * FROM segment_distribution ORDER BY users DESC, user_segment
