-- Each run with the source and the destination count that were reported last.
WITH runs AS (
    SELECT dag_id, execution_date,
           any_value(source_row ORDER BY started_at DESC NULLS LAST, try_id DESC) AS source_row,
           any_value(destination_row ORDER BY started_at DESC NULLS LAST, try_id DESC) AS destination_row
    FROM task_runs
    GROUP BY ALL
)
SELECT dag_id, execution_date,
       strftime(execution_date + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S+05:30') AS local_run_time,
       source_row, destination_row,
       CASE WHEN source_row = destination_row THEN 'matched'
            WHEN source_row <> destination_row THEN 'mismatched'
            ELSE 'incomplete' END AS outcome
FROM runs
WHERE coalesce(source_row, destination_row) IS NOT NULL
