-- Non-empty tables by size with monthly and full-scan cost.
SELECT table_name, table_type, row_count,
       round(size_bytes / 1073741824.0::DOUBLE, 2) AS size_gib,
       round(size_bytes / 1073741824.0::DOUBLE * 0.02::DOUBLE, 4) AS storage_cost_monthly,
       round(size_bytes / 1099511627776.0::DOUBLE * 6.25::DOUBLE, 4) AS full_scan_cost,
       CASE WHEN starts_with(table_name, 'dim_') THEN 'Dimension' WHEN starts_with(table_name, 'fact_') THEN 'Fact'
            WHEN starts_with(table_name, 'derived_') THEN 'Derived' WHEN starts_with(table_name, 'analytics_') THEN 'Analytics'
            ELSE 'Other' END AS category
FROM table_sizes WHERE size_bytes > 0 ORDER BY size_bytes DESC, table_name
