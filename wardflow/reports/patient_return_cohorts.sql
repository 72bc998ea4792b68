-- Patients by the facility and month of their first visit, and by each month in which they visited.
WITH attendances AS (
    SELECT patient_id, first_value(facility_id) OVER patient AS facility_id,
           date_trunc('month', first_value(entered_at) OVER patient)::DATE AS cohort_month,
           date_diff('month', cohort_month, entered_at::DATE)::INT AS months_later
    FROM visits
    WHERE is_valid = 1 AND patient_id IS NOT NULL AND facility_id IS NOT NULL AND entered_at IS NOT NULL
    WINDOW patient AS (PARTITION BY patient_id ORDER BY entered_at, facility_id)
), cohorts AS (
    SELECT facility_id, cohort_month, count(DISTINCT patient_id) AS cohort_size FROM attendances GROUP BY ALL
)
SELECT facility_id, cohort_month, months_later, count(DISTINCT patient_id) AS active_patients, cohort_size,
       active_patients / cohort_size AS return_rate
FROM attendances
JOIN cohorts USING (facility_id, cohort_month)
GROUP BY facility_id, cohort_month, months_later, cohort_size
