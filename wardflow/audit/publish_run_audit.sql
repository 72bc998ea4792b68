-- Each run's ledger entry beside its entries in the two logs.
WITH successes AS (
    SELECT dag_id, execution_date, count(*) AS successes FROM success_log GROUP BY ALL
), failures AS (
    SELECT dag_id, execution_date, count(*) AS failures, arg_max(error_message, try_id) AS last_error
    FROM failure_log
    GROUP BY ALL
)
SELECT dag_id, execution_date, local_run_time[:10]::DATE - 1 AS data_day, source_row, destination_row, outcome,
       coalesce(successes, 0) AS successes, coalesce(failures, 0) AS failures, last_error
FROM count_ledger
FULL JOIN successes USING (dag_id, execution_date)
FULL JOIN failures USING (dag_id, execution_date)
