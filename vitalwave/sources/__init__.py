"""Sources: stored tables, raw sensor files, the subject sheet, lookups."""
