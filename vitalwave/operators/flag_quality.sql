-- Quality flag recomputed against the catalog's normal range.
-- depends: all_rows
SELECT a.measurement_id, a.subject_id, a.session_id, a.measurement_timestamp, a.signal_type, m.value, a.session_type,
       CASE WHEN a.value IS NULL THEN 'MISSING'
            WHEN c.normal_range_min IS NOT NULL AND a.value < c.normal_range_min THEN 'ARTIFACT'
            WHEN c.normal_range_max IS NOT NULL AND a.value > c.normal_range_max THEN 'ARTIFACT'
            ELSE 'VALID' END AS data_quality_flag
FROM (SELECT *, row_number() OVER () AS k FROM all_rows) a
JOIN (SELECT value, row_number() OVER () AS k FROM measurements) m ON m.k = a.k
LEFT JOIN signal_catalog c ON c.signal_type = a.signal_type
