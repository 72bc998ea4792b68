-- Failed runs, grouped by the next good run of their job.
WITH runs AS (
    SELECT dag_id, execution_date,
           bool_or(task_id = 'compare' AND error_text IS NULL AND source_row IS NOT DISTINCT FROM destination_row)
               AS good
    FROM task_runs
    GROUP BY ALL
)
SELECT failed.dag_id, min(failed.execution_date) AS first_failed, max(failed.execution_date) AS last_failed,
       count(*) AS failed_runs, recovery.execution_date AS recovered_at
FROM (SELECT * FROM runs WHERE NOT good) failed
ASOF LEFT JOIN (SELECT * FROM runs WHERE good) recovery
    ON recovery.dag_id = failed.dag_id AND recovery.execution_date > failed.execution_date
GROUP BY failed.dag_id, recovery.execution_date
