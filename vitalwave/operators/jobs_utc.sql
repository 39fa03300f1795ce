-- Job history with UTC wall-clock times.
SELECT job_id, user_email, timezone('UTC', CAST(creation_time AS TIMESTAMPTZ)) AS creation_time, timezone('UTC', CAST(start_time AS TIMESTAMPTZ)) AS start_time, timezone('UTC', CAST(end_time AS TIMESTAMPTZ)) AS end_time, total_slot_ms, total_bytes_processed, total_bytes_billed, cache_hit, statement_type, job_type, state, error_result FROM warehouse_jobs
