-- All export tries, those of the local day 2024-02-01 with the lines delivered as their destination count.
WITH files AS (
    SELECT dag_id, execution_date, count(*) AS lines
    FROM staged_lines
    WHERE NOT (layout = 'billing' AND line_no = 1)
    GROUP BY ALL
)
SELECT try_id, dag_id, execution_date, source_row,
       if((execution_date + INTERVAL 330 MINUTE)::DATE = DATE '2024-02-01', coalesce(lines, 0), destination_row)
           AS destination_row
FROM task_runs
LEFT JOIN files USING (dag_id, execution_date)
WHERE task_id = 'export'
