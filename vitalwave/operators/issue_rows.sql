-- One registered issue per (subject, session type).
SELECT subject_id, session_type, min(issue) AS issue FROM session_issues GROUP BY subject_id, session_type
