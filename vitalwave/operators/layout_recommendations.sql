-- Layout advice rows for non-empty tables.
SELECT table_name, row_count, 'HIGH' AS priority, 'PARTITIONING' AS recommendation,
       'Partition this large table by its date column so filters prune files.' AS advice
FROM table_sizes WHERE row_count > 0 AND row_count > 100000 AND partitioning_type IS NULL
UNION ALL
SELECT table_name, row_count, 'MEDIUM', 'CLUSTERING', 'Sort or cluster by the most filtered keys so row groups can be skipped.'
FROM table_sizes WHERE row_count > 0 AND row_count > 10000 AND num_clustering_fields = 0
UNION ALL
SELECT table_name, row_count, 'LOW', 'PARTITION_FILTER', 'Require a partition filter so no query scans every partition.'
FROM table_sizes WHERE row_count > 0 AND partitioning_type IS NOT NULL AND NOT coalesce(require_partition_filter, false)
