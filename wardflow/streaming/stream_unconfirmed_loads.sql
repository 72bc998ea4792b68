-- Exports, each paired with its run's checks of the next 30 minutes, that none of them confirms.
WITH ended AS (
    SELECT * FROM task_runs WHERE error_text IS NULL AND ended_at IS NOT NULL
)
SELECT e.try_id, e.dag_id, e.execution_date, e.ended_at AS exported_at,
       if(count(c.try_id) > 0, 'mismatch', 'unchecked') AS reason
FROM ended e
LEFT JOIN ended c
    ON c.task_id = 'compare' AND c.dag_id = e.dag_id AND c.execution_date = e.execution_date
   AND c.ended_at BETWEEN e.ended_at AND e.ended_at + INTERVAL 30 MINUTE
WHERE e.task_id = 'export'
GROUP BY e.try_id, e.dag_id, e.execution_date, e.ended_at
HAVING count(c.try_id) FILTER (c.source_row IS NOT DISTINCT FROM c.destination_row) = 0
