-- Errors with no retry left, and comparisons whose counts differ.
SELECT try_id, task_id, dag_id, execution_date,
       coalesce(error_text, 'Row count mismatch detected.') AS error_message,
       retries AS retry_count, hospital_name
FROM task_runs
WHERE (error_text IS NOT NULL AND try_number > coalesce(retries, 0))
   OR (error_text IS NULL AND task_id = 'compare' AND source_row IS DISTINCT FROM destination_row)
