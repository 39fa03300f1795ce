-- Load decision per delivered session folder.
-- depends: file_lines, issue_rows
WITH s AS (SELECT DISTINCT subject_id, session_type, session_id FROM file_lines)
SELECT s.subject_id, s.session_type, s.session_id, i.issue,
       CASE WHEN i.issue IN ('test_not_performed', 'invalid_signals_no_cover_removed') THEN false
            WHEN i.issue IN ('incomplete_procedure', 'duplicated_data', 'split_data') THEN false
            ELSE true END AS load,
       CASE WHEN i.issue IN ('test_not_performed', 'invalid_signals_no_cover_removed', 'incomplete_procedure', 'duplicated_data', 'split_data')
            THEN NULL ELSE i.issue END AS note,
       CASE WHEN i.issue IN ('test_not_performed', 'invalid_signals_no_cover_removed') THEN 'Excluded: ' || i.issue
            WHEN i.issue IN ('incomplete_procedure', 'duplicated_data', 'split_data') THEN 'Skipped: ' || i.issue END AS reason
FROM s LEFT JOIN issue_rows i ON i.subject_id = s.subject_id AND i.session_type = s.session_type
