-- Total stored GiB priced as active and long-term storage.
SELECT count(*)::BIGINT AS tables, coalesce(sum(size_bytes), 0) / 1073741824.0::DOUBLE AS total_gib,
       coalesce(sum(size_bytes), 0) / 1073741824.0::DOUBLE * 0.02::DOUBLE AS active_cost,
       coalesce(sum(size_bytes), 0) / 1073741824.0::DOUBLE * 0.01::DOUBLE AS long_term_cost
FROM table_sizes
