-- Distinct subjects since 2010.
-- depends: feature_rows
SELECT count(DISTINCT subject_id)::BIGINT AS subjects FROM feature_rows
