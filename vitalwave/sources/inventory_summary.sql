-- Folders, counts per quality and MiB per session type.
-- depends: dataset_inventory
SELECT session_type, count(*)::BIGINT AS folders,
       count(*) FILTER (WHERE quality = 'GOOD')::BIGINT AS good,
       count(*) FILTER (WHERE quality = 'INCOMPLETE')::BIGINT AS incomplete,
       count(*) FILTER (WHERE quality = 'PROBLEMATIC')::BIGINT AS problematic,
       sum(size_mib) AS total_mib
FROM dataset_inventory GROUP BY session_type
