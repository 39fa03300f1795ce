-- Each delivered file with its path keys and non-blank lines.
SELECT path, body,
       regexp_extract(path, '([^/]+)/([^/]+)/([^/]+)\.csv$', 1) AS session_type,
       regexp_extract(path, '([^/]+)/([^/]+)/([^/]+)\.csv$', 2) AS subject_id,
       regexp_extract(path, '([^/]+)/([^/]+)/([^/]+)\.csv$', 3) AS signal_file,
       regexp_replace(path, '[^/]+$', '') AS folder,
       regexp_extract(path, '([^/]+)/([^/]+)/([^/]+)\.csv$', 2) || '_' || regexp_extract(path, '([^/]+)/([^/]+)/([^/]+)\.csv$', 1) AS session_id,
       list_filter(string_split(replace(coalesce(body, ''), chr(13), ''), chr(10)), lambda x: trim(x) <> '') AS lines
FROM sensor_files
