-- Every try without an error, except comparisons whose counts differ.
SELECT try_id, task_id, dag_id, execution_date,
       'Task ' || task_id || ' in DAG ' || dag_id || ' succeeded on '
           || strftime(execution_date, '%Y-%m-%dT%H:%M:%S+00:00.') AS success_message,
       hospital_name
FROM task_runs
WHERE error_text IS NULL AND (task_id <> 'compare' OR source_row IS NOT DISTINCT FROM destination_row)
