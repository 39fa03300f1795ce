-- Per folder: expected files present, missing names, MiB, issue and quality.
-- depends: file_lines, issue_rows
WITH f AS (
    SELECT session_type, subject_id,
           list_distinct(list(signal_file) FILTER (WHERE signal_file IN ('BVP', 'EDA', 'TEMP', 'ACC', 'HR', 'IBI', 'tags'))) AS present,
           sum(octet_length(encode(body))) / 1048576.0::DOUBLE AS size_mib
    FROM file_lines GROUP BY session_type, subject_id
), m AS (
    SELECT f.*, list_sort(list_filter(['BVP', 'EDA', 'TEMP', 'ACC', 'HR', 'IBI', 'tags'], lambda x: NOT list_contains(coalesce(present, []), x))) AS missing_files
    FROM f
)
SELECT m.session_type, m.subject_id, len(coalesce(present, []))::INTEGER AS files_present, missing_files,
       coalesce(size_mib, 0.0) AS size_mib, i.issue,
       CASE WHEN i.issue IS NOT NULL THEN 'PROBLEMATIC' WHEN len(missing_files) > 0 THEN 'INCOMPLETE' ELSE 'GOOD' END AS quality
FROM m LEFT JOIN issue_rows i ON i.subject_id = m.subject_id AND i.session_type = m.session_type
