-- The whole recovery job returns the per-type summary.
-- depends: recovery_summary
SELECT * FROM recovery_summary
