-- A subject and a body for every entry of the failure log.
WITH alerts AS (
    SELECT try_id, dag_id,
           printf('%d:%02d:%02d', retry_delay_s // 3600, retry_delay_s // 60 % 60, retry_delay_s % 60) AS delay,
           [
               'Task ID: ' || task_id,
               'DAG ID: ' || dag_id,
               'Execution Date: ' || strftime(execution_date, '%Y-%m-%dT%H:%M:%S+00:00'),
               'Retries: ' || coalesce(retries::VARCHAR, 'None'),
               'Delay between retry: ' || if(retry_delay_s >= 0, delay, 'None'),
               'Error: ' || coalesce(error_text, 'Row count mismatch detected.'),
               'Source Row Count: ' || coalesce(source_row::VARCHAR, 'None'),
               'Destination Row Count: ' || coalesce(destination_row::VARCHAR, 'None')
           ] AS lines,
           if(coalesce(source_row, destination_row) IS NULL, 6, 8) AS shown
    FROM task_runs
    WHERE try_id IN (SELECT try_id FROM failure_log)
)
SELECT try_id, dag_id, 'Alert: Task Failure or Row Mismatch in ' || dag_id AS subject,
       '<br>' || array_to_string(lines[1:shown], E'</br>\n<br>') || '</br>' AS body
FROM alerts
