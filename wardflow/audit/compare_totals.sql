-- Each local day's successful tries beside the number of all valid visits that name a patient.
WITH days AS (
    SELECT (execution_date + INTERVAL 330 MINUTE)::DATE AS day,
           count(*) FILTER (
               error_text IS NULL AND (task_id <> 'compare' OR source_row IS NOT DISTINCT FROM destination_row)
           ) AS left_total
    FROM task_runs
    GROUP BY ALL
)
SELECT *, (SELECT count(patient_id) FROM visits WHERE is_valid = 1) AS right_total,
       left_total = (SELECT count(patient_id) FROM visits WHERE is_valid = 1) AS matched
FROM days
