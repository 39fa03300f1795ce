-- The whole stress job returns the per-profile summary.
-- depends: stress_profile_summary
SELECT * FROM stress_profile_summary ORDER BY avg_stress DESC NULLS LAST, stress_profile_type
