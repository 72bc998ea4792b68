-- Runs per job and local month, by whether a matching comparison ended within 15 minutes of their date.
WITH runs AS (
    SELECT dag_id, execution_date,
           min(date_diff('us', execution_date, ended_at) / 6e7) FILTER (
               task_id = 'compare' AND error_text IS NULL AND source_row IS NOT DISTINCT FROM destination_row
           ) AS minutes_waited
    FROM task_runs
    GROUP BY ALL
)
SELECT dag_id, date_trunc('month', execution_date + INTERVAL 330 MINUTE)::DATE AS month_start, count(*) AS runs,
       count(*) FILTER (minutes_waited <= 15) AS on_time_runs, count(*) FILTER (minutes_waited > 15) AS late_runs,
       count(*) FILTER (minutes_waited IS NULL) AS unconfirmed_runs, max(minutes_waited) AS longest_wait_minutes
FROM runs
GROUP BY ALL
