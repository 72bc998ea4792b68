-- Per job and task: its tries and runs, how they ended, and the durations of its clean tries.
WITH tries AS (
    SELECT *,
           bool_and(error_text IS NOT NULL) OVER run AS all_erred,
           bool_or(error_text IS NOT NULL) OVER run AS any_erred,
           if(error_text IS NULL AND ended_at >= started_at, date_diff('us', started_at, ended_at) / 1e6, NULL)
               AS seconds
    FROM task_runs
    WINDOW run AS (PARTITION BY dag_id, task_id, execution_date)
)
SELECT dag_id, task_id, count(*) AS tries, count(DISTINCT execution_date) AS runs,
       count(DISTINCT execution_date) FILTER (all_erred) AS failed_runs,
       count(DISTINCT execution_date) FILTER (any_erred AND NOT all_erred) AS rescued_runs,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.95) AS p95_seconds
FROM tries
GROUP BY ALL
