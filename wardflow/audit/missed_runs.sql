-- The days between each of a job's run days and its next one.
WITH days AS (
    SELECT DISTINCT dag_id, (execution_date + INTERVAL 330 MINUTE)::DATE AS day FROM task_runs
), steps AS (
    SELECT *, lead(day) OVER (PARTITION BY dag_id ORDER BY day) AS next_day FROM days
)
SELECT dag_id, day + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - day - 1)::INT AS missed_days
FROM steps
WHERE next_day > day + 1
