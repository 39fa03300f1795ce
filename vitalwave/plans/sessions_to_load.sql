-- Delivered sessions that pass the registry and are not in the facts yet.
-- depends: apply_known_issues
SELECT session_id FROM apply_known_issues
WHERE load AND session_id NOT IN (SELECT DISTINCT session_id FROM measurements WHERE session_id IS NOT NULL)
