-- Per signal file: MISSING, SKIPPED, EMPTY, BAD or LOADED, with rows loaded.
-- depends: file_lines, signal_file_parts, sessions_to_load
WITH present AS (
    SELECT path, session_id, signal_file, false AS missing, len(lines) = 0 AS empty,
           NOT coalesce(header_ok AND (signal_file = 'IBI' OR sample_rate > 0) AND cells_ok, false) AS bad,
           len(data) * CASE WHEN signal_file = 'ACC' THEN 3 ELSE 1 END AS n
    FROM signal_file_parts
), folders AS (
    SELECT folder, session_id, list(signal_file) AS have FROM file_lines GROUP BY folder, session_id
), absent AS (
    SELECT folder || name || '.csv' AS path, session_id, name AS signal_file, true AS missing, false AS empty, false AS bad, 0 AS n
    FROM folders, (VALUES ('BVP'), ('EDA'), ('TEMP'), ('ACC'), ('HR'), ('IBI')) AS e(name)
    WHERE NOT list_contains(have, name)
), r AS (SELECT * FROM present UNION ALL SELECT * FROM absent)
SELECT path, session_id, signal_file,
       CASE WHEN missing THEN 'MISSING' WHEN session_id NOT IN (SELECT session_id FROM sessions_to_load) THEN 'SKIPPED'
            WHEN empty THEN 'EMPTY' WHEN bad THEN 'BAD' ELSE 'LOADED' END AS status,
       CASE WHEN NOT missing AND session_id IN (SELECT session_id FROM sessions_to_load) AND NOT empty AND NOT bad
            THEN n ELSE 0 END::BIGINT AS rows_loaded
FROM r
